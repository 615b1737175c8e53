SELECT rep_tr AS territory, year, quarter,
       count(*) AS n_sales, count(DISTINCT rep_id) AS n_reps, sum(amount) AS revenue
FROM sales_with_terms
GROUP BY ALL
