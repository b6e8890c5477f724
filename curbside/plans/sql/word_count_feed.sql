-- Word counts per tumbling 2 s window of arrival time.
WITH t AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
)
SELECT to_timestamp(((epoch_us(arrived_at) // 2000000) + 1) * 2) AS window_end, token, count(*) AS occurrences
FROM (SELECT arrived_at, unnest(toks) AS token FROM t) u
GROUP BY window_end, token
