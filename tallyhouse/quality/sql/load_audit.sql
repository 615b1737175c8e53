SELECT stage, year, count(*) AS n_rows, coalesce(sum(amount), 0) AS revenue
FROM (
    SELECT 'feed' AS stage, year, amount FROM feed
    UNION ALL SELECT 'sales', year, amount FROM sales
    UNION ALL SELECT 'product_facts', year, CAST(total_revenue AS DECIMAL(38, 4)) FROM product_facts
    UNION ALL SELECT 'rep_facts', year, CAST(total_revenue AS DECIMAL(38, 4)) FROM rep_facts
)
GROUP BY ALL
