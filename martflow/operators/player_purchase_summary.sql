WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id
                                 ORDER BY received_ts, purchase_ts, player_id, purchase_type NULLS FIRST, amount NULLS FIRST) AS rn
    FROM game_purchases
  ) t WHERE rn = 1
), p AS (
  SELECT player_id, COUNT(*) AS n_purchases, CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
  FROM once GROUP BY player_id
), s AS (
  SELECT player_id, COUNT(*) AS n_sessions, AVG(session_minutes) AS avg_minutes
  FROM (SELECT DISTINCT session_id, player_id, session_minutes FROM player_sessions) y GROUP BY player_id
)
SELECT COALESCE(p.player_id, s.player_id) AS player_id, CAST(COALESCE(p.n_purchases, 0) AS BIGINT) AS n_purchases,
       p.total_amount, CAST(COALESCE(s.n_sessions, 0) AS BIGINT) AS n_sessions, s.avg_minutes
FROM p FULL OUTER JOIN s ON p.player_id = s.player_id
