-- Messages more than 2 s older than the newest earlier message of their partition.
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, ts FROM citation_lines),
w AS (
  SELECT *, max(ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM m
)
SELECT kafka_partition, kafka_offset, ts, newest_before,
  (epoch_us(newest_before) - epoch_us(ts)) / 1000000.0 AS delay_seconds
FROM w
WHERE epoch_us(newest_before) - epoch_us(ts) > 2000000
