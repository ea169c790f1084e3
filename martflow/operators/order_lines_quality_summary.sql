SELECT column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       CAST(n_invalid AS BIGINT) AS n_invalid,
       CAST((SELECT COUNT(*) - COUNT(DISTINCT row_id) FROM order_lines) AS BIGINT) AS n_repeated
FROM (
  SELECT 'order_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_date IS NULL) AS n_null,
         COUNT(*) FILTER (WHERE order_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(order_date, '/', 3) AS INTEGER), CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE) END) IS NULL) AS n_invalid FROM order_lines
  UNION ALL
  SELECT 'ship_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE ship_date IS NULL) AS n_null,
         COUNT(*) FILTER (WHERE ship_date IS NOT NULL AND (CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(ship_date, '/', 3) AS INTEGER), CAST(split_part(ship_date, '/', 1) AS INTEGER), CAST(split_part(ship_date, '/', 2) AS INTEGER)) AS DATE) END) IS NULL) AS n_invalid FROM order_lines
  UNION ALL
  SELECT 'sales' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE sales IS NULL) AS n_null,
         COUNT(*) FILTER (WHERE sales IS NOT NULL AND (CASE WHEN regexp_full_match(trim(sales), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(sales) AS DECIMAL(18,4)) END) IS NULL) AS n_invalid FROM order_lines
  UNION ALL
  SELECT 'quantity' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE quantity IS NULL) AS n_null,
         COUNT(*) FILTER (WHERE quantity IS NOT NULL AND (CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) IS NULL) AS n_invalid FROM order_lines
  UNION ALL
  SELECT 'profit' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE profit IS NULL) AS n_null,
         COUNT(*) FILTER (WHERE profit IS NOT NULL AND (CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END) IS NULL) AS n_invalid FROM order_lines
  UNION ALL
  SELECT 'customer_name', COUNT(*), COUNT(*) FILTER (WHERE customer_name IS NULL),
         COUNT(*) FILTER (WHERE customer_name IS NOT NULL AND customer_name <> trim(customer_name)) FROM order_lines
) t
