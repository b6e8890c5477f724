-- Non-NULL values that are not one JSON object, or hold a field of the wrong type.
WITH d AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM record_messages
), typed AS (
  SELECT *,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN json_type(j, '$.year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.year') AS INTEGER) END AS year,
    CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(j, '$.rating') AS DOUBLE) END AS rating,
    CASE WHEN json_type(j, '$.duration') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.duration') AS INTEGER) END AS duration
  FROM d
)
SELECT kafka_partition, kafka_offset, ts, key, value,
  CASE WHEN j IS NULL THEN 'malformed' ELSE 'bad_field' END AS reason
FROM typed
WHERE value IS NOT NULL AND (
  j IS NULL
  OR (json_type(j, '$.id') NOT IN ('NULL') AND id IS NULL)
  OR (json_type(j, '$.name') NOT IN ('NULL') AND name IS NULL)
  OR (json_type(j, '$.year') NOT IN ('NULL') AND year IS NULL)
  OR (json_type(j, '$.rating') NOT IN ('NULL') AND rating IS NULL)
  OR (json_type(j, '$.duration') NOT IN ('NULL') AND duration IS NULL)
)
