SELECT file_name, count(*) AS n_rows,
       count(*) FILTER (txn_date IS NULL) AS bad_dates,
       min(line_no) FILTER (txn_date IS NULL) AS first_bad_line,
       first(date_text ORDER BY line_no) FILTER (txn_date IS NULL) AS first_bad_text,
       bad_dates = 0 AS passed
FROM feed
GROUP BY file_name
