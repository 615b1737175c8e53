SELECT CAST(4 - bit_count(grouping(region, country_name, year, quarter)) AS INT) AS depth,
       region, country_name, year, quarter,
       count(*) AS n_sales, count(DISTINCT cust) AS n_customers,
       CAST(sum(qty) AS BIGINT) AS units, sum(amount) AS revenue
FROM reported_sales LEFT JOIN regions USING (country_name)
GROUP BY ROLLUP (region, country_name, year, quarter)
HAVING n_sales > 0
