WITH once AS (
  SELECT DISTINCT session_id, player_id, n_purchases, session_minutes, n_games FROM player_sessions
)
SELECT player_id, CAST(COALESCE(SUM(n_purchases), 0) AS BIGINT) AS total_purchases,
       AVG(session_minutes) AS avg_minutes, AVG(CAST(n_games AS DOUBLE)) AS avg_games
FROM once GROUP BY player_id
