-- One row per message (equal ts, key, value), first copy's position, number of copies.
SELECT first(kafka_partition ORDER BY kafka_offset, kafka_partition) AS kafka_partition,
  min(kafka_offset) AS kafka_offset, ts, key, value, count(*) AS copies
FROM citation_lines
GROUP BY ts, key, value
