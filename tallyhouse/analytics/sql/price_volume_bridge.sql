WITH yearly AS (
    SELECT prod, year, CAST(sum(qty) AS BIGINT) AS units, sum(amount) AS revenue
    FROM reported_sales
    GROUP BY ALL
    HAVING units > 0
),
changes AS (
    SELECT a.prod, a.year, b.units AS units_before, a.units, b.revenue AS revenue_before, a.revenue,
           (a.units - b.units) * CAST(b.revenue * 10000 AS HUGEINT) AS scaled
    FROM yearly a JOIN yearly b ON a.prod = b.prod AND a.year = b.year + 1
)
SELECT * EXCLUDE (scaled),
       CAST(sign(scaled) * ((abs(scaled) + 50 * units_before) // (100 * units_before))
            AS DECIMAL(35, 0)) * 0.01 AS volume_effect,
       revenue - revenue_before - CAST(volume_effect AS DECIMAL(38, 4)) AS price_effect
FROM changes
