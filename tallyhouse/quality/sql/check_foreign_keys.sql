SELECT relation, missing_value, count(*) AS n_rows
FROM (
    SELECT 'feed_rep' AS relation, CAST(rep_id AS VARCHAR) AS missing_value
    FROM txn_feed ANTI JOIN rep_feed USING (rep_id)
    UNION ALL
    SELECT 'feed_country', country FROM txn_feed ANTI JOIN country_regions USING (country)
    UNION ALL
    SELECT 'update_rep', CAST(rep_id AS VARCHAR) FROM rep_updates ANTI JOIN rep_feed USING (rep_id)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
