SELECT 'order_basket' AS report, 'Order:' || order_id AS key,
       'distinctProducts:' || CAST(COUNT(DISTINCT product_id) AS VARCHAR) || ',totalQuantity:' || CAST(SUM(quantity) AS VARCHAR) AS value
FROM (SELECT order_id, product_id, CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity FROM order_lines) t
WHERE quantity IS NOT NULL GROUP BY order_id
UNION ALL
SELECT 'character_sessions', character_name || ',' || season, CAST(COUNT(*) AS VARCHAR)
FROM character_sessions GROUP BY character_name, season
