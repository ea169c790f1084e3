SELECT CAST(GROUPING(order_month, region, category) AS INTEGER) AS level, order_month, region, category,
       COUNT(*) AS n_lines, CAST(SUM(sales) AS DOUBLE) AS total_sales
FROM (
  SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(order_date, '/', 3) AS INTEGER), CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE) END) AS DATE) AS order_month, region, category, CASE WHEN regexp_full_match(trim(sales), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(sales) AS DECIMAL(18,4)) END AS sales
  FROM order_lines
) t
WHERE order_month IS NOT NULL AND sales IS NOT NULL
GROUP BY ROLLUP (order_month, region, category)
