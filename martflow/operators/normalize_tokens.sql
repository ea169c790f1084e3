WITH split_lines AS (
  SELECT file_name, line_no,
         regexp_split_to_array(regexp_replace(line, '^[ \t\n\x0B\f\r]+', ''), '[ \t\n\x0B\f\r]+') AS parts
  FROM text_lines
), tokens AS (
  SELECT file_name, line_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS word
  FROM split_lines
)
SELECT file_name, line_no, pos, word FROM (
  SELECT file_name, line_no, pos, lower(regexp_replace(word, '[^a-zA-Z0-9]', '', 'g')) AS word FROM tokens WHERE word <> ''
) t WHERE word <> ''
