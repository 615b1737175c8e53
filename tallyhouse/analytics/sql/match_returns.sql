WITH last_of_day AS (
    SELECT * FROM sales
    WHERE qty > 0
    QUALIFY row_number() OVER (
        PARTITION BY cust, prod, price, txn_date ORDER BY file_name DESC, line_no DESC
    ) = 1
),
matched AS (
    SELECT r.*, CASE WHEN r.txn_date - p.txn_date <= 90 THEN p END AS purchase
    FROM (SELECT * FROM sales WHERE qty < 0) r
    ASOF LEFT JOIN last_of_day p
        ON r.cust = p.cust AND r.prod = p.prod AND r.price = p.price AND r.txn_date >= p.txn_date
)
SELECT file_name, txn_id, amount,
       purchase.file_name AS match_file, purchase.txn_id AS match_txn_id,
       CAST(txn_date - purchase.txn_date AS INT) AS days_between,
       qty < -purchase.qty AS exceeds_purchase
FROM matched
