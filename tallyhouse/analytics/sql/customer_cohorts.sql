WITH bought AS (
    SELECT *, CAST(date_trunc('quarter', min(txn_date) OVER (PARTITION BY cust)) AS DATE) AS cohort
    FROM reported_sales
    WHERE qty > 0
),
sizes AS (SELECT cohort, count(DISTINCT cust) AS cohort_size FROM bought GROUP BY cohort)
SELECT cohort, CAST(date_diff('quarter', cohort, txn_date) AS INT) AS quarters_since, cohort_size,
       count(DISTINCT cust) AS n_active, n_active / cohort_size AS retention, sum(amount) AS revenue
FROM bought JOIN sizes USING (cohort)
GROUP BY cohort, quarters_since, cohort_size
