-- Spans of months with one usual fine per violation code.
WITH c AS (
  SELECT violation_code, date_trunc('month', d) AS month, fine FROM (
    SELECT violation_code,
      CASE WHEN regexp_full_match(split_part(issue_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(split_part(issue_date, 'T', 1), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END AS d,
      CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fine_amount, ' ') AS DOUBLE) END AS fine
    FROM citations) t
  WHERE violation_code IS NOT NULL AND d IS NOT NULL AND fine IS NOT NULL
), f AS (SELECT violation_code, month, fine, count(*) AS n FROM c GROUP BY ALL),
u AS (
  SELECT *, sum(n) OVER (PARTITION BY violation_code, month) AS total FROM f
  QUALIFY row_number() OVER (PARTITION BY violation_code, month ORDER BY n DESC, fine) = 1
), s AS (
  SELECT *, row_number() OVER (PARTITION BY violation_code ORDER BY month)
          - row_number() OVER (PARTITION BY violation_code, fine ORDER BY month) AS span FROM u
)
SELECT violation_code, CAST(min(month) AS DATE) AS from_month, CAST(max(month) AS DATE) AS to_month, fine, CAST(sum(total) AS BIGINT) AS citations
FROM s GROUP BY violation_code, fine, span
