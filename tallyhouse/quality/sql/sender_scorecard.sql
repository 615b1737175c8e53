SELECT sender, CAST(year(received_at) AS INT) AS year, CAST(month(received_at) AS INT) AS month,
       count(DISTINCT file_name) AS n_files,
       count(*) AS n_rows,
       count(*) FILTER (reason = 'bad_date') AS n_bad_date,
       count(*) FILTER (reason = 'missing_value') AS n_missing_value,
       count(*) FILTER (reason = 'bad_price') AS n_bad_price,
       count(*) FILTER (reason = 'duplicate_key') AS n_duplicate_key,
       count(reason) / count(*) AS rejected_share
FROM txn_feed
LEFT JOIN rejected_rows USING (file_name, line_no)
LEFT JOIN txn_files USING (file_name)
GROUP BY ALL
