SELECT file_name, txn_id, CAST(txn_date AS VARCHAR) AS txn_date, cust, prod, qty, rep_id, amount
FROM sales
