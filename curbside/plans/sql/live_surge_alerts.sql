-- Minutes in which a code has at least 5 tickets and over twice its mean of the ten minutes before.
WITH v AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end, string_split(value, ',')[15] AS violation_code, string_split(value, ',')[17] AS fine
  FROM citation_lines
), c AS (
  SELECT window_end, violation_code, count(*) AS tickets FROM v
  WHERE regexp_full_match(fine, '[+-]?[0-9]+') AND TRY_CAST(fine AS HUGEINT) BETWEEN -2147483648 AND 2147483647
  GROUP BY ALL
), u AS (
  SELECT a.window_end, a.violation_code, a.tickets,
    coalesce((SELECT sum(b.tickets) FROM c b WHERE b.violation_code = a.violation_code
              AND b.window_end < a.window_end AND b.window_end >= a.window_end - INTERVAL 10 MINUTE), 0) / 10.0 AS usual
  FROM c a
)
SELECT window_end, violation_code, tickets, CAST(usual AS DOUBLE) AS usual FROM u
WHERE tickets >= 5 AND tickets > 2 * usual AND window_end >= (SELECT min(window_end) FROM v) + INTERVAL 10 MINUTE
