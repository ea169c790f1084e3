SELECT c.name AS customer_name, o.comment AS order_comment
FROM tbl_customers c JOIN tbl_orders o ON c.customer_key = o.customer_key
