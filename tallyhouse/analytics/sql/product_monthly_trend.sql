WITH series AS (
    SELECT prod, i, CAST(2020 + i // 12 AS INT) AS year, CAST(i % 12 + 1 AS INT) AS month,
           coalesce(sum(amount), 0) AS revenue
    FROM (SELECT prod, unnest(range(48)) AS i FROM (SELECT DISTINCT prod FROM reported_sales))
    LEFT JOIN (SELECT prod, (year - 2020) * 12 + month - 1 AS i, amount FROM reported_sales)
        USING (prod, i)
    GROUP BY ALL
)
SELECT a.prod, a.year, a.month, a.revenue,
       sum(b.revenue) FILTER (b.year = a.year) AS year_to_date,
       sum(b.revenue) FILTER (a.i >= 11 AND b.i > a.i - 12) AS trailing_12,
       sum(b.revenue) FILTER (b.i = a.i - 12) AS year_ago
FROM series a JOIN series b ON a.prod = b.prod AND b.i <= a.i
GROUP BY ALL
