SELECT row_id, the_date, strftime(the_date, '%Y-%m-%d') AS iso_text
FROM (SELECT row_id, CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(ship_date, '/', 3) AS INTEGER), CAST(split_part(ship_date, '/', 1) AS INTEGER), CAST(split_part(ship_date, '/', 2) AS INTEGER)) AS DATE) END AS the_date FROM order_lines) t
WHERE the_date IS NOT NULL
