WITH words AS (
    SELECT file_name, line_no, unnest(string_split_regex(lower(regexp_replace(line, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+')) AS word
    FROM text_lines
), found AS (
    SELECT word, file_name, count(*) AS n, min(line_no) AS first_line_no FROM words WHERE word <> '' GROUP BY word, file_name
)
SELECT word, file_name, n, first_line_no,
       n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS score
FROM found
