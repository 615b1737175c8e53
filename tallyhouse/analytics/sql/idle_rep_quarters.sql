WITH quarters AS (
    SELECT rep_id, rep_tr, hire_date,
           unnest(range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 3 MONTH)) AS start
    FROM reps
)
SELECT rep_id, CAST(year(start) AS INT) AS year, 'Q' || quarter(start) AS quarter,
       rep_tr AS territory, max(txn_date) FILTER (txn_date < start) AS last_sale_date
FROM quarters LEFT JOIN (SELECT DISTINCT rep_id, txn_date FROM sales) USING (rep_id)
WHERE hire_date IS NULL OR hire_date <= last_day(start + INTERVAL 2 MONTH)
GROUP BY rep_id, start, rep_tr
HAVING count(*) FILTER (date_trunc('quarter', txn_date) = start) = 0
