-- Newest message per non-NULL key (ts, then offset, then partition); NULL value deletes the key.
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, kafka_offset DESC, kafka_partition DESC) AS rn
  FROM typed WHERE key IS NOT NULL
)
SELECT key, ts, id, name, year, rating, duration FROM ranked WHERE rn = 1 AND value IS NOT NULL
