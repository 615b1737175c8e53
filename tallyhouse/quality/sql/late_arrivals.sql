SELECT sender, CAST(year(received_at) AS INT) AS year, CAST(month(received_at) AS INT) AS month,
       count(*) AS n_sales,
       count(*) FILTER (delay > 30) AS n_late,
       coalesce(sum(amount) FILTER (delay > 30), 0) AS late_revenue,
       count(*) FILTER (delay < 0) AS n_future,
       CAST(max(delay) AS INT) AS max_delay_days
FROM (
    SELECT sender, received_at, amount, CAST(received_at AS DATE) - txn_date AS delay
    FROM sales JOIN txn_files USING (file_name)
    WHERE received_at IS NOT NULL
)
GROUP BY ALL
