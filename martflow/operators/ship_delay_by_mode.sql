SELECT ship_mode, COUNT(*) AS n_lines, AVG(days) AS avg_days, CAST(MIN(days) AS INTEGER) AS min_days,
       CAST(MAX(days) AS INTEGER) AS max_days, COUNT(*) FILTER (WHERE days < 0) AS n_shipped_before_order
FROM (
  SELECT ship_mode, CAST(date_diff('day', CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(order_date, '/', 3) AS INTEGER), CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE) END, CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(ship_date, '/', 3) AS INTEGER), CAST(split_part(ship_date, '/', 1) AS INTEGER), CAST(split_part(ship_date, '/', 2) AS INTEGER)) AS DATE) END) AS INTEGER) AS days
  FROM order_lines
) t
WHERE days IS NOT NULL
GROUP BY ship_mode
