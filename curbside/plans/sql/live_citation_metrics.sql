-- The four metric topics per 10 s window sliding by 2 s.
WITH parsed AS (
  SELECT *,
    f[1] AS ticket_number, f[6] AS plate_state, f[15] AS violation_code, f[16] AS violation_description,
    CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS INTEGER) END AS fine
  FROM (SELECT *, string_split(value, ',') AS f FROM citation_lines) s
), src AS (SELECT * FROM parsed), metric_rows AS (
  SELECT ts, 'all' AS metric, NULL AS key, NULL::BIGINT AS fine FROM src
  UNION ALL SELECT ts, 'code', violation_code, fine FROM src WHERE fine IS NOT NULL
  UNION ALL SELECT ts, 'state', plate_state, fine FROM src WHERE fine IS NOT NULL
), agg AS (
  SELECT to_timestamp(((epoch_us(ts) // 2000000) + 1 + i) * 2) AS window_end, metric, key, count(*) AS n, CAST(sum(fine) AS BIGINT) AS total, max(fine) AS top
  FROM metric_rows, unnest(range(5)) r(i)
  GROUP BY window_end, metric, key
)
SELECT window_end, 'real1' AS topic, CAST(n AS VARCHAR) AS value FROM agg WHERE metric = 'all'
UNION ALL SELECT window_end, 'real2', '(' || key || ',' || total || ')' FROM agg WHERE metric = 'code' AND total > 50
UNION ALL SELECT window_end, 'real3', '(' || key || ',' || n || ')' FROM agg WHERE metric = 'code'
UNION ALL SELECT window_end, 'real4', '(' || key || ',' || top || ')' FROM agg WHERE metric = 'state'
