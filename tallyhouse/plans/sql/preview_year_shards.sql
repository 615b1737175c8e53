SELECT year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY file_name, line_no) AS INT) AS row_no,
       file_name, txn_id, txn_date, cust, prod, qty, amount
FROM sales
QUALIFY row_no <= 10
