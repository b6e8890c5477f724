-- Invalid lines with the reason: missing position 16, or not a 32-bit integer there.
WITH parsed AS (
  SELECT *,
    f[1] AS ticket_number, f[6] AS plate_state, f[15] AS violation_code, f[16] AS violation_description,
    CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS INTEGER) END AS fine
  FROM (SELECT *, string_split(value, ',') AS f FROM citation_lines) s
)
SELECT kafka_partition, kafka_offset, ts, value,
  CASE WHEN f[17] IS NULL THEN 'too_short' ELSE 'bad_fine' END AS reason
FROM parsed
WHERE fine IS NULL
