SELECT *,
       (SELECT start_year FROM year_range) AS start_year,
       (SELECT end_year FROM year_range) AS end_year
FROM (
    SELECT 'top_products' AS report, rank_no AS row_no, product_name, NULL AS label,
           total_revenue, total_units
    FROM top_products
    UNION ALL
    SELECT 'quarterly_revenue', row_no, product_name, quarter, total_revenue, NULL
    FROM quarterly_revenue
    UNION ALL
    SELECT 'country_revenue', row_no, product_name, country_name, total_revenue, NULL
    FROM country_revenue
)
