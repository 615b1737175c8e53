SELECT product_id, product_name, country_id, month, year, total_revenue, total_units_sold
FROM product_facts
JOIN products USING (product_name, unit_cost)
JOIN countries USING (country_name)
