WITH buyers AS (
    SELECT prod, year, cust, sum(amount) AS spent,
           spent / sum(spent) OVER (PARTITION BY prod, year) AS share
    FROM reported_sales
    GROUP BY prod, year, cust
    HAVING spent > 0
)
SELECT prod, year, count(*) AS n_buyers, sum(spent) AS revenue, sum(share * share) AS concentration,
       first(cust ORDER BY spent DESC, cust) AS top_customer, max(share) AS top_share
FROM buyers
GROUP BY ALL
