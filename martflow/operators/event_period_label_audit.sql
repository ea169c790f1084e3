SELECT period, COUNT(*) AS n_rows, CAST(COALESCE(SUM(n_purchases), 0) AS BIGINT) AS n_purchases,
       COALESCE(period IN ('pre', 'pendant', 'post'), false) AS counted
FROM event_purchases
GROUP BY period
