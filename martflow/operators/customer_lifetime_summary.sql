SELECT customer_id, COUNT(DISTINCT order_id) AS n_orders, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date, CAST(SUM(sales) AS DOUBLE) AS total_sales, CAST(SUM(profit) AS DOUBLE) AS total_profit
FROM (
  SELECT customer_id, order_id, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(order_date, '/', 3) AS INTEGER), CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE) END AS order_date, CASE WHEN regexp_full_match(trim(sales), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(sales) AS DECIMAL(18,4)) END AS sales, CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS profit
  FROM order_lines
) t
WHERE order_date IS NOT NULL
GROUP BY customer_id
