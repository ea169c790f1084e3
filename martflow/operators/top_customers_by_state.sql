SELECT state, CAST(rnk AS INTEGER) AS rank, customer_id, CAST(total AS DOUBLE) AS total_profit FROM (
  SELECT state, customer_id, total,
         row_number() OVER (PARTITION BY state ORDER BY total DESC, customer_id) AS rnk
  FROM (
    SELECT state, customer_id, SUM(p) AS total
    FROM (SELECT state, customer_id,
                 CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS p
          FROM order_lines) t
    WHERE p IS NOT NULL
    GROUP BY state, customer_id
  ) g
) r WHERE rnk <= 3
