SELECT c.name AS customer_name, CAST(SUM(o.total_price) AS DOUBLE) AS total_price
FROM tbl_customers c JOIN tbl_orders o ON c.customer_key = o.customer_key
GROUP BY c.name
