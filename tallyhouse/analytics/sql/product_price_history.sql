WITH days AS (
    SELECT prod, txn_date, price
    FROM sales
    WHERE qty > 0 AND price > 0
    GROUP BY prod, txn_date, price
    QUALIFY row_number() OVER (PARTITION BY prod, txn_date ORDER BY count(*) DESC, price DESC) = 1
),
runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY prod ORDER BY txn_date)
               - row_number() OVER (PARTITION BY prod, price ORDER BY txn_date) AS run
    FROM days
)
SELECT prod, min(txn_date) AS first_date, max(txn_date) AS last_date, price,
       lag(price) OVER (PARTITION BY prod ORDER BY min(txn_date)) AS previous_price,
       count(*) AS sale_days
FROM runs
GROUP BY prod, price, run
