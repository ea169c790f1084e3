SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_failing AS BIGINT) AS n_failing FROM (
  SELECT 'purchase_type_null' AS check_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE purchase_type IS NULL) AS n_failing FROM game_purchases
  UNION ALL
  SELECT 'purchase_type_not_canonical', COUNT(*),
         COUNT(*) FILTER (WHERE purchase_type IS NOT NULL AND purchase_type NOT IN ('gems', 'coins', 'skin', 'battle_pass', 'bundle'))
  FROM game_purchases
  UNION ALL
  SELECT 'amount_null', COUNT(*), COUNT(*) FILTER (WHERE amount IS NULL) FROM game_purchases
  UNION ALL
  SELECT 'amount_negative', COUNT(*), COUNT(*) FILTER (WHERE amount < 0) FROM game_purchases
  UNION ALL
  SELECT 'delivered_late', COUNT(*), COUNT(*) FILTER (WHERE received_ts > purchase_ts + INTERVAL 72 HOURS) FROM game_purchases
  UNION ALL
  SELECT 'redelivered_copies', COUNT(*), COUNT(*) - COUNT(DISTINCT purchase_id) FROM game_purchases
) t
