WITH purchases AS (
    SELECT purchase_id, player_id, purchase_ts, received_ts, amount FROM game_purchases
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY received_ts, purchase_ts, player_id, purchase_type NULLS FIRST, amount NULLS FIRST) = 1
), marked AS (
    SELECT *, coalesce(purchase_ts - lag(purchase_ts) OVER w >= INTERVAL 30 MINUTE, true)::INT AS apart
    FROM purchases WHERE received_ts <= purchase_ts + INTERVAL 72 HOUR
    WINDOW w AS (PARTITION BY player_id ORDER BY purchase_ts)
), numbered AS (
    SELECT *, sum(apart) OVER (PARTITION BY player_id ORDER BY purchase_ts ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT player_id, min(purchase_ts) AS burst_start, max(purchase_ts) AS burst_end, count(*) AS n_purchases, sum(amount) AS total_amount
FROM numbered GROUP BY player_id, burst
