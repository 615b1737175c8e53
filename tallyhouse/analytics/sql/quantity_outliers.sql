SELECT *, median(abs(qty - median_qty)) OVER (PARTITION BY prod) AS deviation
FROM (
    SELECT file_name, txn_id, cust, prod, qty, median(qty) OVER (PARTITION BY prod) AS median_qty
    FROM sales
    WHERE qty > 0
)
QUALIFY deviation > 0 AND qty > median_qty + 10 * deviation
