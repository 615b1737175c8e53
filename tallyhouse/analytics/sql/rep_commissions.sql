SELECT rep_id, year, quarter, sum(amount) AS revenue,
       CAST(round(coalesce(sum(amount * rate * 0.01), 0), 2) AS DECIMAL(38, 2)) AS commission,
       count(*) FILTER (rate IS NULL) AS n_unrated
FROM (
    SELECT *,
           CASE WHEN rep_cm BETWEEN 0 AND 100
                THEN CAST(CAST(rep_cm AS VARCHAR) AS DECIMAL(7, 4))
           END AS rate
    FROM sales_with_terms
    WHERE year BETWEEN 2020 AND 2023
)
GROUP BY ALL
