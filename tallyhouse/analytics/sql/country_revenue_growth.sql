SELECT *,
       CASE WHEN revenue_before > 0 THEN (revenue - revenue_before) / revenue_before END AS growth
FROM (
    SELECT prod, country_name, latest AS year,
           coalesce(sum(amount) FILTER (s.year = latest), 0) AS revenue,
           coalesce(sum(amount) FILTER (s.year < latest), 0) AS revenue_before
    FROM (SELECT *, max(year) OVER () AS latest FROM reported_sales) s
    WHERE s.year >= latest - 1
    GROUP BY ALL
)
