SELECT year, count(*) AS n_sales, CAST(sum(qty) AS BIGINT) AS units, sum(amount) AS revenue,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM sales
GROUP BY year
