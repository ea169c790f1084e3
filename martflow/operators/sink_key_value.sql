SELECT customer_id || chr(9) || CAST(CAST(SUM(p) AS DECIMAL(38,4)) AS VARCHAR) AS line
FROM (SELECT customer_id, CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS p FROM order_lines) t
WHERE p IS NOT NULL
GROUP BY customer_id
