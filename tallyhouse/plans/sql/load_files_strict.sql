WITH checked AS (
    SELECT *,
           NOT is_sound OR line_no > min(line_no) OVER (PARTITION BY file_name, txn_id) AS is_faulty
    FROM feed
),
staged AS (
    SELECT *,
           CASE WHEN file_name = min(file_name) FILTER (is_faulty) OVER () THEN 'failed'
                WHEN file_name > min(file_name) FILTER (is_faulty) OVER () THEN 'not_reached'
                ELSE 'loaded'
           END AS status
    FROM checked
)
SELECT file_name, status,
       count(*) FILTER (status = 'loaded') AS stored_rows,
       coalesce(sum(amount) FILTER (status = 'loaded'), 0) AS stored_revenue,
       min(line_no) FILTER (status = 'failed' AND is_faulty) AS fault_line
FROM staged
GROUP BY ALL
