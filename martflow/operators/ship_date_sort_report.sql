SELECT ship_date, order_id, customer_name
FROM (SELECT CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(ship_date, '/', 3) AS INTEGER), CAST(split_part(ship_date, '/', 1) AS INTEGER), CAST(split_part(ship_date, '/', 2) AS INTEGER)) AS DATE) END AS ship_date, order_id, customer_name FROM order_lines) t
WHERE ship_date IS NOT NULL
ORDER BY ship_date DESC, order_id ASC NULLS FIRST, customer_name ASC NULLS FIRST
