SELECT end_year AS most_recent_year FROM year_range
