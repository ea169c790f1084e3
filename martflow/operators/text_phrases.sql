WITH words AS (
    SELECT list_filter(list_transform(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9]', '', 'g'))), lambda w: w <> '') AS w
    FROM text_lines
), pairs AS (
    SELECT w[i] AS first_word, w[i + 1] AS second_word, count(*) AS n FROM (SELECT w, unnest(range(1, len(w))) AS i FROM words) GROUP BY ALL
), cells AS (
    SELECT *, n::DOUBLE AS a, sum(n) OVER (PARTITION BY first_word)::DOUBLE AS r, sum(n) OVER (PARTITION BY second_word)::DOUBLE AS c, sum(n) OVER ()::DOUBLE AS t
    FROM pairs
), scored AS (
    SELECT first_word, second_word, n, 2 * (a * ln(a * t / (r * c))
        + CASE WHEN r > a THEN (r - a) * ln((r - a) * t / (r * (t - c))) ELSE 0 END
        + CASE WHEN c > a THEN (c - a) * ln((c - a) * t / ((t - r) * c)) ELSE 0 END
        + CASE WHEN t - r - c + a > 0 THEN (t - r - c + a) * ln((t - r - c + a) * t / ((t - r) * (t - c))) ELSE 0 END) AS score
    FROM cells WHERE n >= 2 AND a * t > r * c
)
SELECT * FROM scored WHERE score >= 10.83
