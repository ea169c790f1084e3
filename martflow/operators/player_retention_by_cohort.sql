WITH active AS (
    SELECT DISTINCT player_id, date_trunc('week', session_start AT TIME ZONE 'UTC')::DATE AS week FROM player_sessions
), started AS (
    SELECT *, min(week) OVER (PARTITION BY player_id) AS cohort_week FROM active
), sizes AS (
    SELECT cohort_week, count(DISTINCT player_id) AS cohort_size FROM started GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS n_players, cohort_size, count(*) / cohort_size AS retention
FROM started JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
