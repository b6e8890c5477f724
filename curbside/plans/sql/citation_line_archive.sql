-- Valid lines once per (partition, offset).
WITH parsed AS (
  SELECT *,
    f[1] AS ticket_number, f[6] AS plate_state, f[15] AS violation_code, f[16] AS violation_description,
    CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS INTEGER) END AS fine
  FROM (SELECT *, string_split(value, ',') AS f FROM citation_lines) s
)
SELECT DISTINCT kafka_partition, kafka_offset, ts, ticket_number, plate_state, violation_code,
  violation_description, fine
FROM parsed
WHERE fine IS NOT NULL
