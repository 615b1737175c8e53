SELECT prod, CAST(year(txn_date) AS INT) AS year, CAST(month(txn_date) AS INT) AS month,
       coalesce(sum(amount) FILTER (NOT is_corrected), 0) AS revenue_before,
       coalesce(sum(amount) FILTER (is_corrected), 0) AS revenue_after,
       CAST(sum(if(is_corrected, 0, qty)) AS BIGINT) AS units_before,
       CAST(sum(if(is_corrected, qty, 0)) AS BIGINT) AS units_after
FROM (
    SELECT prod, txn_date, qty, amount, false AS is_corrected FROM sales
    UNION ALL
    SELECT prod, txn_date, qty, amount, true FROM corrected_sales
)
WHERE year(txn_date) BETWEEN 2020 AND 2023
GROUP BY ALL
HAVING revenue_before <> revenue_after OR units_before <> units_after
