SELECT event_id,
       CAST(SUM(CASE WHEN period = 'pre' THEN COALESCE(n_purchases, 0) ELSE 0 END) AS BIGINT) AS n_pre,
       CAST(SUM(CASE WHEN period = 'pendant' THEN COALESCE(n_purchases, 0) ELSE 0 END) AS BIGINT) AS n_during,
       CAST(SUM(CASE WHEN period = 'post' THEN COALESCE(n_purchases, 0) ELSE 0 END) AS BIGINT) AS n_post
FROM event_purchases GROUP BY event_id
