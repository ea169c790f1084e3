WITH events AS (
    SELECT event_id, min(purchase_date) AS event_start, max(purchase_date) AS event_end FROM event_purchases WHERE period = 'pendant' GROUP BY event_id
), bought AS (
    SELECT player_id, (purchase_ts AT TIME ZONE 'UTC')::DATE AS day, amount FROM game_purchases
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY received_ts, purchase_ts, player_id, purchase_type NULLS FIRST, amount NULLS FIRST) = 1
), sums AS (
    SELECT event_id, event_start, event_end,
        count(DISTINCT player_id) FILTER (day < event_start) AS players_before, count(DISTINCT player_id) FILTER (day >= event_start) AS players_during,
        coalesce(sum(amount) FILTER (day < event_start), 0)::DECIMAL(38,4) AS amount_before,
        coalesce(sum(amount) FILTER (day >= event_start), 0)::DECIMAL(38,4) AS amount_during
    FROM events LEFT JOIN bought ON day BETWEEN event_start - (event_end - event_start + 1)::INT AND event_end
    GROUP BY ALL
)
SELECT *, CASE WHEN amount_before > 0 THEN amount_during::DOUBLE / amount_before::DOUBLE - 1 END AS change FROM sums
