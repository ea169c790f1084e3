SELECT row_id, column_name, value FROM (
  SELECT row_id, 'order_date' AS column_name, order_date AS value, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(order_date, '/', 3) AS INTEGER), CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE) END IS NULL AS bad FROM order_lines
  UNION ALL SELECT row_id, 'ship_date', ship_date, CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(ship_date, '/', 3) AS INTEGER), CAST(split_part(ship_date, '/', 1) AS INTEGER), CAST(split_part(ship_date, '/', 2) AS INTEGER)) AS DATE) END IS NULL FROM order_lines
  UNION ALL SELECT row_id, 'sales', sales, CASE WHEN regexp_full_match(trim(sales), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(sales) AS DECIMAL(18,4)) END IS NULL FROM order_lines
  UNION ALL SELECT row_id, 'quantity', quantity, CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END IS NULL FROM order_lines
  UNION ALL SELECT row_id, 'profit', profit, CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END IS NULL FROM order_lines
) t WHERE bad
