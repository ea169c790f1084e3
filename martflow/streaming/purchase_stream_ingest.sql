SELECT purchase_id, purchase_ts, received_ts, player_id, purchase_type, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id
                               ORDER BY received_ts, purchase_ts, player_id, purchase_type NULLS FIRST, amount NULLS FIRST) AS rn
  FROM game_purchases
) t WHERE rn = 1
