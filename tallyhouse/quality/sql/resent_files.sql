WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS size
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM txn_feed WHERE COLUMNS(*) IS NOT NULL)
)
SELECT a.file_name AS first_file, b.file_name AS later_file,
       a.size AS first_rows, b.size AS later_rows, count(*) AS shared_rows,
       count(*) = greatest(a.size, b.size) AS identical
FROM contents a
JOIN contents b USING (txn_id, date_text, cust, prod, qty, unitcost, country, rep_id)
WHERE a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.size, b.size
HAVING 2 * count(*) >= least(a.size, b.size)
