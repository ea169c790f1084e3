WITH played AS (
    SELECT DISTINCT player_id, epoch_us(session_start) AS b, epoch_us(session_start) + round(session_minutes * 60000000)::BIGINT AS e
    FROM player_sessions WHERE session_minutes > 0 AND isfinite(session_minutes)
), parts AS (
    SELECT player_id, h, greatest(b, h * 3600000000) AS b, least(e, (h + 1) * 3600000000) AS e
    FROM (SELECT *, unnest(range(b // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM played WHERE e > b)
), reached AS (
    SELECT *, max(e) OVER (PARTITION BY player_id, h ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM parts
), runs AS (
    SELECT *, count(*) FILTER (r IS NULL OR b > r) OVER (PARTITION BY player_id, h ORDER BY b, e) AS run FROM reached
), online AS (
    SELECT player_id, h, min(b) AS b, max(e) AS e FROM runs GROUP BY player_id, h, run
), moments AS (
    SELECT h, m, sum(d) AS d FROM (SELECT h, b AS m, 1 AS d FROM online UNION ALL SELECT h, e, -1 FROM online) GROUP BY h, m
), peaks AS (
    SELECT h, max(n) AS peak FROM (SELECT h, sum(d) OVER (PARTITION BY h ORDER BY m) AS n FROM moments) GROUP BY h
)
SELECT make_timestamptz(h * 3600000000) AS hour_start, count(DISTINCT player_id) AS n_players, any_value(peak)::BIGINT AS peak_players,
    sum(e - b) / 60000000 AS player_minutes
FROM online JOIN peaks USING (h) GROUP BY h
