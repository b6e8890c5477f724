-- Per topic partition: its span of offsets, different offsets, gaps and repeated rows.
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
  count(DISTINCT kafka_offset) AS messages,
  max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
  count(*) - count(DISTINCT kafka_offset) AS repeated
FROM citation_lines
GROUP BY 1
