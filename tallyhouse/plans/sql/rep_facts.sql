SELECT * EXCLUDE (n_sales) FROM rep_facts
