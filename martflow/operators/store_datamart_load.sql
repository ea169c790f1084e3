WITH lines AS (
    SELECT DISTINCT ON (row_id) * FROM order_lines
), cells AS (
    SELECT 'customer' AS entity, customer_id AS id, unnest([
        {'a': 'customer_name', 'v': customer_name}, {'a': 'segment', 'v': segment}]) AS c FROM lines
    UNION ALL SELECT 'product', product_id, unnest([
        {'a': 'category', 'v': category}, {'a': 'sub_category', 'v': sub_category}, {'a': 'product_name', 'v': product_name}]) FROM lines
    UNION ALL SELECT 'order', order_id, unnest([
        {'a': 'customer_id', 'v': customer_id}, {'a': 'order_date', 'v': order_date}, {'a': 'ship_date', 'v': ship_date}, {'a': 'ship_mode', 'v': ship_mode},
        {'a': 'country', 'v': country}, {'a': 'city', 'v': city}, {'a': 'state', 'v': state}, {'a': 'postal_code', 'v': postal_code}, {'a': 'region', 'v': region}]) FROM lines
), trimmed AS (
    SELECT entity, id, c.a AS attribute, trim(c.v) AS v FROM cells
), counted AS (
    SELECT entity, id, attribute, CASE WHEN attribute NOT IN ('order_date', 'ship_date') THEN v
        ELSE (CASE WHEN regexp_full_match(v, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(v, '/', 3) AS INTEGER), CAST(split_part(v, '/', 1) AS INTEGER), CAST(split_part(v, '/', 2) AS INTEGER)) AS DATE) END)::VARCHAR END AS value, count(*) AS n FROM trimmed GROUP BY ALL
)
SELECT entity, id, attribute, arg_min(value, (-n, encode(value))) AS value, count(*) AS n_values
FROM counted WHERE value <> '' GROUP BY entity, id, attribute
