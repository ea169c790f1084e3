SELECT row_id, order_id, customer_id, product_id, CAST(profit AS DOUBLE) AS profit
FROM (SELECT row_id, order_id, customer_id, product_id, CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS profit FROM order_lines) t
WHERE profit IS NOT NULL
ORDER BY t.profit DESC, row_id
LIMIT 10
