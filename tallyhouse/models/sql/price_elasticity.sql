SELECT prod, count(*) AS n_sales, count(DISTINCT price) AS n_prices,
       regr_slope(ln(qty), ln(price)) AS elasticity,
       regr_intercept(ln(qty), ln(price)) AS intercept
FROM reported_sales
WHERE qty > 0 AND price > 0
GROUP BY prod
HAVING n_sales >= 30 AND n_prices > 1 AND count(DISTINCT qty) > 1
