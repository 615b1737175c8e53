SELECT cust, row_number() OVER ranked AS rank_no, revenue,
       sum(revenue) OVER ranked AS cumulative_revenue,
       CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (SELECT cust, sum(amount) AS revenue FROM reported_sales GROUP BY cust HAVING revenue > 0)
WINDOW ranked AS (ORDER BY revenue DESC, cust)
