SELECT cust,
       CAST(row_number() OVER (PARTITION BY cust ORDER BY sale_no) AS BIGINT) AS handover_no,
       txn_date, from_rep, rep_id AS to_rep, gap_days
FROM (
    SELECT *, row_number() OVER in_time AS sale_no, lag(rep_id) OVER in_time AS from_rep,
           CAST(txn_date - lag(txn_date) OVER in_time AS INT) AS gap_days
    FROM sales
    WINDOW in_time AS (PARTITION BY cust ORDER BY txn_date, file_name, line_no)
)
WHERE from_rep <> rep_id
