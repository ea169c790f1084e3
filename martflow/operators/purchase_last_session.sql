WITH purchases AS (
    SELECT purchase_id, player_id, purchase_ts, amount FROM game_purchases
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY received_ts, purchase_ts, player_id, purchase_type NULLS FIRST, amount NULLS FIRST) = 1
)
SELECT purchase_id, p.player_id, purchase_ts, amount, session_id, session_start
FROM purchases p LEFT JOIN player_sessions s ON s.player_id = p.player_id AND s.session_start <= p.purchase_ts
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY session_start DESC NULLS LAST, session_id DESC) = 1
