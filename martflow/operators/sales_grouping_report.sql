WITH base AS (
  SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(order_date, '/', 3) AS INTEGER), CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE) END AS order_date, state, category, order_id, product_id,
         CASE WHEN regexp_full_match(trim(sales), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(sales) AS DECIMAL(18,4)) END AS sales, CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity
  FROM order_lines
), valid AS (SELECT * FROM base WHERE sales IS NOT NULL)
SELECT 'DateState' AS grain, order_date, state, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS order_id,
       CAST(SUM(sales) AS DOUBLE) AS total_sales, CAST(NULL AS BIGINT) AS distinct_products, CAST(NULL AS BIGINT) AS total_quantity
FROM valid WHERE order_date IS NOT NULL GROUP BY order_date, state
UNION ALL
SELECT 'DateCategory', order_date, NULL, category, NULL, CAST(SUM(sales) AS DOUBLE), NULL, NULL
FROM valid WHERE order_date IS NOT NULL GROUP BY order_date, category
UNION ALL
SELECT 'Order', NULL, NULL, NULL, order_id, NULL, COUNT(DISTINCT product_id), CAST(SUM(quantity) AS BIGINT)
FROM valid WHERE quantity IS NOT NULL GROUP BY order_id
