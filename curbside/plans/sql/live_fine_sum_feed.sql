-- '(code,sum)' of valid fines per window and code when the sum is over 50.
WITH parsed AS (
  SELECT *,
    f[1] AS ticket_number, f[6] AS plate_state, f[15] AS violation_code, f[16] AS violation_description,
    CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS INTEGER) END AS fine
  FROM (SELECT *, string_split(value, ',') AS f FROM citation_lines) s
)
SELECT to_timestamp(((epoch_us(ts) // 2000000) + 1 + i) * 2) AS window_end, '(' || violation_code || ',' || CAST(sum(fine) AS BIGINT) || ')' AS value
FROM parsed, unnest(range(5)) r(i)
WHERE fine IS NOT NULL
GROUP BY window_end, violation_code
HAVING sum(fine) > 50
