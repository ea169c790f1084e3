SELECT t.customer_key, t.n_orders,
       CAST(t.n_orders AS DOUBLE) / (SELECT COUNT(*) FROM tbl_orders) AS share_of_orders,
       t.customer_key IN (SELECT customer_key FROM tbl_customers) AS known_customer
FROM (
  SELECT customer_key, COUNT(*) AS n_orders FROM tbl_orders GROUP BY customer_key
  ORDER BY n_orders DESC, customer_key LIMIT 20
) t
ORDER BY t.n_orders DESC, t.customer_key
