WITH repaired AS (
    SELECT *,
           [
               day FOR day IN [
                   date_text,
                   regexp_replace(date_text, '^(\d{4})-(\d\d)-(\d\d)$', '\2/\3/\1'),
                   regexp_replace(date_text, '^(\d+)/(\d+)/(\d{4})$', '\2/\1/\3'),
                   regexp_replace(date_text, '/(\d\d)$', '/20\1'),
                   regexp_replace(date_text, ' \d\d?(:\d\d){1,2}$', '')
               ]
               IF regexp_full_match(day, '\d\d?/\d\d?/[1-9]\d{3}')
                  AND try_strptime(day, '%m/%d/%Y') IS NOT NULL
           ] AS dates,
           [
               cost FOR cost IN [
                   regexp_replace(unitcost, '^\$', ''), regexp_replace(unitcost, ',(\d\d?)$', '.\1')
               ]
               IF regexp_full_match(cost, '-?\d{1,10}(\.\d{1,4})?')
           ] AS prices,
           len(dates) > 0 AND len(prices) > 0 AND txn_id IS NOT NULL AND cust IS NOT NULL
               AND prod IS NOT NULL AND qty IS NOT NULL AND country IS NOT NULL
               AND rep_id IS NOT NULL AS is_mended
    FROM txn_feed SEMI JOIN rejected_rows USING (file_name, line_no)
),
loaded AS (
    SELECT file_name, line_no, txn_id, CAST(strptime(dates[1], '%m/%d/%Y') AS DATE) AS txn_date,
           CAST(qty * CAST(prices[1] AS DECIMAL(25, 4)) AS DECIMAL(25, 4)) AS amount
    FROM repaired ANTI JOIN sales USING (file_name, txn_id)
    WHERE is_mended
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, txn_id)
)
SELECT file_name, r.line_no, txn_id,
       CASE WHEN NOT is_mended THEN 'still_bad'
            WHEN r.line_no = s.line_no THEN 'loaded'
            ELSE 'key_taken'
       END AS outcome,
       s.txn_date, s.amount
FROM repaired r
LEFT JOIN (
    SELECT file_name, line_no, txn_id, txn_date, amount FROM sales UNION ALL SELECT * FROM loaded
) s USING (file_name, txn_id)
