SELECT rep_tr AS territory,
       CAST(if(txn_date < hire_date, -1, (txn_date - hire_date) // 365) AS INT) AS tenure_years,
       count(DISTINCT rep_id) AS n_reps, count(*) AS n_sales, sum(amount) AS revenue
FROM reported_sales JOIN reps USING (rep_id)
GROUP BY ALL
