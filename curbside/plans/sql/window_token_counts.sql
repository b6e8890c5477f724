-- Per window, occurrences of comma-separated tokens (trailing empty tokens dropped).
WITH t AS (
  SELECT ts, CASE WHEN value = '' THEN ['']
                  WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS toks
  FROM citation_lines
)
SELECT to_timestamp(((epoch_us(ts) // 2000000) + 1 + i) * 2) AS window_end, token, count(*) AS occurrences
FROM (SELECT ts, unnest(toks) AS token FROM t) u, unnest(range(5)) r(i)
GROUP BY window_end, token
