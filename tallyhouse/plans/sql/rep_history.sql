WITH states AS (
    SELECT rep_id, CAST(NULL AS DATE) AS valid_from, {'tr': rep_tr, 'cm': rep_cm} AS terms
    FROM rep_feed
    UNION ALL
    SELECT rep_id, effective_on, CASE WHEN kind = 'put' THEN {'tr': rep_tr, 'cm': rep_cm} END
    FROM daily_rep_updates
),
changes AS (
    SELECT * FROM states
    QUALIFY terms IS DISTINCT FROM
        lag(terms) OVER (PARTITION BY rep_id ORDER BY valid_from NULLS FIRST)
)
SELECT rep_id, CAST(count(terms) OVER in_time AS INT) AS version_no,
       terms.tr AS rep_tr, terms.cm AS rep_cm,
       valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY rep_id ORDER BY valid_from NULLS FIRST)
QUALIFY terms IS NOT NULL
