SELECT character_name, season, COUNT(*) AS n_sessions, COUNT(win_rate) AS n_rated,
       AVG(win_rate) AS avg_win_rate, CAST(SUM(n_matches) AS BIGINT) AS total_matches
FROM character_sessions GROUP BY character_name, season
