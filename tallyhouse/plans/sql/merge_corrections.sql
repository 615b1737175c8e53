SELECT * EXCLUDE (price) FROM corrected_sales
