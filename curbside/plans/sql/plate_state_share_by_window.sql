-- Per window: valid lines, lines with a plate state other than CA, and their share.
WITH parsed AS (
  SELECT ts, f[6] AS plate_state,
    CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS INTEGER) END AS fine
  FROM (SELECT *, string_split(value, ',') AS f FROM citation_lines) s
)
SELECT to_timestamp(((epoch_us(ts) // 2000000) + 1 + i) * 2) AS window_end,
  count(*) AS lines,
  count(*) FILTER (WHERE plate_state IS DISTINCT FROM 'CA') AS out_of_state,
  count(*) FILTER (WHERE plate_state IS DISTINCT FROM 'CA') / count(*) AS share
FROM parsed, unnest(range(5)) r(i)
WHERE fine IS NOT NULL
GROUP BY window_end
