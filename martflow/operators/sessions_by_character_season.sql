SELECT character_name, season, COUNT(*) AS n_sessions
FROM character_sessions GROUP BY character_name, season
