SELECT customer_id, CAST(SUM(p) AS DOUBLE) AS total_profit
FROM (SELECT customer_id, CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS p FROM order_lines) t
WHERE p IS NOT NULL
GROUP BY customer_id
ORDER BY SUM(p) DESC, customer_id
LIMIT 10
