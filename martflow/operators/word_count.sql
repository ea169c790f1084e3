WITH clean_tokens AS (
  SELECT word FROM (
    SELECT lower(regexp_replace(word, '[^a-zA-Z0-9]', '', 'g')) AS word
    FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word FROM text_lines) t
  ) u WHERE word <> ''
)
SELECT word, COUNT(*) AS n FROM clean_tokens GROUP BY word
