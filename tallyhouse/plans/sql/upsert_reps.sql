WITH deciding AS (
    SELECT * FROM daily_rep_updates
    QUALIFY effective_on = max(effective_on) OVER (PARTITION BY rep_id)
)
SELECT rep_id, rep_fn AS first_name, rep_ln AS last_name, rep_tr AS region, rep_ph AS phone,
       rep_cm AS commission_rate, hire_date, effective_on AS updated_on
FROM (
    SELECT * FROM rep_feed ANTI JOIN deciding USING (rep_id)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE kind = 'put'
)
LEFT JOIN valid_hire_dates USING (rep_hire_date)
