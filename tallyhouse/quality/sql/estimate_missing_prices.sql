WITH closing AS (
    SELECT prod, txn_date, last(price ORDER BY file_name, line_no) AS price
    FROM sales
    WHERE price > 0
    GROUP BY ALL
),
unpriced AS (
    SELECT * FROM feed
    WHERE coalesce(unitcost, '') IN ('', 'NA')
      AND txn_date IS NOT NULL AND prod IS NOT NULL AND qty IS NOT NULL
)
SELECT file_name, line_no, u.prod, c.txn_date AS price_date, c.price AS estimated_price,
       CAST(qty * CAST(c.price AS DECIMAL(25, 4)) AS DECIMAL(25, 4)) AS estimated_amount
FROM unpriced u ASOF LEFT JOIN closing c ON u.prod = c.prod AND u.txn_date >= c.txn_date
