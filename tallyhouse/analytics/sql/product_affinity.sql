WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY prod) AS n
    FROM (SELECT DISTINCT cust, txn_date, prod FROM sales WHERE qty > 0)
)
SELECT a.prod AS prod_a, b.prod AS prod_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT (cust, txn_date)) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b USING (cust, txn_date)
WHERE a.prod < b.prod
GROUP BY a.prod, b.prod, a.n, b.n
HAVING n_both >= 3
