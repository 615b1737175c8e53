SELECT rep_id, rep_fn AS first_name, rep_ln AS last_name, rep_tr AS region, rep_ph AS phone,
       rep_cm AS commission_rate, hire_date, strftime(hire_date, '%m-%d-%Y') AS hire_date_text
FROM reps
