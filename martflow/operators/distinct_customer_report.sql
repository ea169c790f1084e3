SELECT DISTINCT customer_name FROM order_lines WHERE customer_name IS NOT NULL
