SELECT coalesce(l.file_name, d.file_name) AS file_name, sender,
       CASE WHEN l.file_name IS NULL THEN 'unlisted'
            WHEN d.file_name IS NOT NULL THEN 'ok'
            WHEN received_at IS NOT NULL THEN 'empty'
            ELSE 'never_arrived'
       END AS status,
       count(d.line_no) AS n_rows
FROM txn_files l FULL JOIN txn_feed d ON l.file_name = d.file_name
GROUP BY ALL
