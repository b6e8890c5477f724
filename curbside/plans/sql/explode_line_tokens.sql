-- One row per space-separated token with its 0-based position.
WITH t AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
)
SELECT file_name, line_number, CAST(p - 1 AS INTEGER) AS position, toks[p] AS token
FROM t, unnest(range(1, len(toks) + 1)) r(p)
