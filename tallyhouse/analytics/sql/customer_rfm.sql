SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER () AS INT)
           AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER () AS INT)
           AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT)
           AS m_score
FROM (
    SELECT cust, CAST(DATE '2024-01-01' - max(txn_date) AS INT) AS recency_days,
           count(DISTINCT txn_date) AS order_days, sum(amount) AS revenue
    FROM reported_sales
    WHERE qty > 0
    GROUP BY cust
)
