WITH ranked AS (
    SELECT rep_id, year, quarter, rep_tr AS territory, total_revenue,
           rank() OVER (PARTITION BY rep_tr, year, quarter ORDER BY total_revenue DESC) AS rank_no,
           year * 4 + CAST(quarter[2] AS INT) AS period
    FROM rep_facts JOIN rep_feed USING (rep_id)
)
SELECT a.* EXCLUDE (period), b.rank_no AS previous_rank
FROM ranked a LEFT JOIN ranked b ON a.rep_id = b.rep_id AND a.period = b.period + 1
