SELECT row_id, customer_id, profit
FROM (SELECT row_id, customer_id, CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS profit FROM order_lines) t
WHERE profit IS NOT NULL
