WITH raw_tokens AS (
  SELECT word FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word FROM text_lines) t
  WHERE word <> ''
)
SELECT word, COUNT(*) AS n FROM raw_tokens GROUP BY word ORDER BY n DESC, word LIMIT 10
