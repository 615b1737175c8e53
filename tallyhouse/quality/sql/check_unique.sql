SELECT file_name, txn_id, count(*) AS n_rows,
       count(DISTINCT (date_text, cust, prod, qty, unitcost, country, rep_id)) AS n_versions,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM txn_feed
WHERE txn_id IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
