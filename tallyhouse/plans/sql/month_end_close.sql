WITH versions AS (
    SELECT file_name, txn_id, coalesce(received_at, txn_date) AS known_at,
           NULL AS issued_at, NULL AS correction_id, txn_date, qty, amount
    FROM sales LEFT JOIN txn_files USING (file_name)
    UNION ALL
    SELECT file_name, txn_id, issued_at, issued_at, correction_id,
           if(kind = 'put', txn_date, NULL), qty, amount
    FROM usable_corrections
),
standing AS (
    SELECT file_name, txn_id, close_month, txn_date, CAST(qty AS BIGINT) AS qty, amount
    FROM (
        SELECT DISTINCT file_name, txn_id, CAST(date_trunc('month', known_at) AS DATE) AS close_month
        FROM versions
    ) JOIN versions USING (file_name, txn_id)
    WHERE date_trunc('month', known_at) <= close_month
    QUALIFY row_number() OVER (
        PARTITION BY file_name, txn_id, close_month
        ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
),
entries AS (
    SELECT close_month, txn_date, 1 AS n, qty, amount FROM standing
    UNION ALL
    SELECT lead(close_month) OVER (PARTITION BY file_name, txn_id ORDER BY close_month),
           txn_date, -1, -qty, -amount
    FROM standing
)
SELECT *,
       sum(revenue_change) OVER (PARTITION BY sale_month ORDER BY close_month) AS revenue_as_closed
FROM (
    SELECT CAST(date_trunc('month', txn_date) AS DATE) AS sale_month, close_month,
           CAST(sum(n) AS BIGINT) AS sales_change, CAST(sum(qty) AS BIGINT) AS units_change,
           sum(amount) AS revenue_change
    FROM entries
    WHERE txn_date IS NOT NULL AND close_month IS NOT NULL
    GROUP BY ALL
)
WHERE sales_change <> 0 OR units_change <> 0 OR revenue_change <> 0
