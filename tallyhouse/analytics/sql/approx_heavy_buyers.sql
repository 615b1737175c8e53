SELECT cust, prod, count(*) AS approx_sales, CAST(sum(count(*)) OVER () AS BIGINT) AS total_sales
FROM sales
GROUP BY cust, prod
QUALIFY 1000 * approx_sales >= total_sales
