SELECT character_name, season, AVG(win_rate) AS avg_win_rate
FROM character_sessions GROUP BY character_name, season
