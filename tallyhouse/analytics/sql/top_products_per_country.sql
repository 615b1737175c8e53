SELECT country_name, year,
       CAST(row_number() OVER (market ORDER BY revenue DESC, prod) AS INT) AS rank_no,
       prod, revenue, units,
       CASE WHEN sum(revenue) OVER market > 0 THEN revenue / sum(revenue) OVER market END AS share
FROM (
    SELECT country_name, year, prod, sum(amount) AS revenue, CAST(sum(qty) AS BIGINT) AS units
    FROM reported_sales
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY country_name, year)
QUALIFY rank_no <= 5
