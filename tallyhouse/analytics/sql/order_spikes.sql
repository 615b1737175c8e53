WITH days AS (
    SELECT cust, prod, txn_date, CAST(sum(qty) AS BIGINT) AS units
    FROM sales
    WHERE qty > 0
    GROUP BY ALL
)
SELECT cust, prod, d.txn_date, d.units,
       count(*) AS history_days, CAST(sum(h.units) AS BIGINT) AS history_units
FROM days d JOIN days h USING (cust, prod)
WHERE d.txn_date - h.txn_date BETWEEN 1 AND 90
GROUP BY cust, prod, d.txn_date, d.units
HAVING history_days >= 3 AND d.units * history_days > 3 * history_units
