SELECT file_name, txn_id AS sale_id, txn_date, product_id, rep_id, customer_id,
       qty AS quantity, amount AS total_cost
FROM sales
JOIN products ON prod = product_name AND price = unit_cost
JOIN customers USING (cust)
