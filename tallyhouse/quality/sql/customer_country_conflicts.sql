SELECT cust, country AS sale_country, country_name AS home_country,
       count(*) AS n_sales, sum(amount) AS revenue, min(txn_date) AS first_date
FROM sales JOIN homes USING (cust)
WHERE country <> country_name
GROUP BY ALL
