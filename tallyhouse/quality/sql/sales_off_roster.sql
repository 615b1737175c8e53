SELECT s.rep_id,
       CASE WHEN u.kind = 'leave' THEN 'after_leaving'
            WHEN u.kind IS NULL AND r.rep_id IS NULL THEN 'not_on_roster'
            WHEN s.txn_date < h.hire_date THEN 'before_hiring'
       END AS problem,
       count(*) AS n_sales, sum(amount) AS revenue,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM sales s
ASOF LEFT JOIN daily_rep_updates u ON s.rep_id = u.rep_id AND s.txn_date >= u.effective_on
LEFT JOIN rep_feed r ON s.rep_id = r.rep_id
LEFT JOIN valid_hire_dates h
    ON h.rep_hire_date = if(u.kind IS NULL, r.rep_hire_date, u.rep_hire_date)
WHERE problem IS NOT NULL
GROUP BY ALL
