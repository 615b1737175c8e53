SELECT cust, prod, count(*) AS order_days, median(gap) AS median_gap,
       CAST(max(gap) AS INT) AS max_gap, max(txn_date) AS last_date,
       last_date + CAST(ceil(median_gap) AS INT) AS next_due
FROM (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY cust, prod ORDER BY txn_date) AS gap
    FROM (SELECT DISTINCT cust, prod, txn_date FROM reported_sales WHERE qty > 0)
)
GROUP BY cust, prod
HAVING order_days >= 3
