WITH RECURSIVE
accounts AS (SELECT DISTINCT cust, rep_id FROM sales),
links AS (SELECT DISTINCT a.rep_id, b.rep_id AS other FROM accounts a JOIN accounts b USING (cust)),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.rep_id, links.other FROM reach JOIN links ON reach.other = links.rep_id
),
members AS (SELECT rep_id, min(other) AS network_id FROM reach GROUP BY rep_id)
SELECT *
FROM members
JOIN (
    SELECT network_id, count(DISTINCT rep_id) AS n_reps, count(DISTINCT cust) AS n_customers,
           sum(amount) AS revenue
    FROM sales JOIN members USING (rep_id)
    GROUP BY network_id
) USING (network_id)
