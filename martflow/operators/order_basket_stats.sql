SELECT order_id, COUNT(DISTINCT product_id) AS distinct_products, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM (SELECT order_id, product_id, CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity FROM order_lines) t
WHERE quantity IS NOT NULL
GROUP BY order_id
