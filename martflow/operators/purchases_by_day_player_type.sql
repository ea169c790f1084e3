WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id
                                 ORDER BY received_ts, purchase_ts, player_id, purchase_type NULLS FIRST, amount NULLS FIRST) AS rn
    FROM game_purchases
  ) t WHERE rn = 1
)
SELECT CAST(timezone('UTC', purchase_ts) AS DATE) AS purchase_date, player_id, purchase_type,
       COUNT(*) AS n_purchases, CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
FROM once GROUP BY 1, 2, 3
