-- Occurrences of every space-separated token over all lines.
WITH t AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
)
SELECT token, count(*) AS occurrences FROM (SELECT unnest(toks) AS token FROM t) u GROUP BY token
