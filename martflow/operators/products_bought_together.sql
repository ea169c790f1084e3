WITH bought AS (
    SELECT DISTINCT order_id, product_id FROM order_lines
), counts AS (
    SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, n_orders, a.n AS n_orders_a, b.n AS n_orders_b,
       n_orders * (SELECT count(DISTINCT order_id) FROM order_lines)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
