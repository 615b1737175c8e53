SELECT 'product' AS fact, product_name AS name, unit_cost, country_name,
       CAST(NULL AS BIGINT) AS rep_id, year, month AS period_no, region, total_revenue,
       total_units_sold, CAST(NULL AS DECIMAL(38, 2)) AS avg_amount_per_sale
FROM product_facts LEFT JOIN regions USING (country_name)
UNION ALL BY NAME
SELECT 'rep' AS fact, rep_name AS name, rep_id, year, CAST(quarter[2] AS INT) AS period_no,
       total_revenue, avg_amount_per_sale
FROM rep_facts
