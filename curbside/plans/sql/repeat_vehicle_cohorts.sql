-- Vehicles by month of their first ticket and by month of every ticket.
WITH t AS (
  SELECT upper(trim(rp_state_plate, ' ')) AS s, upper(trim(plate_number, ' ')) AS p,
    CASE WHEN regexp_full_match(split_part(issue_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(split_part(issue_date, 'T', 1), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END AS d
  FROM citations JOIN citation_plates USING (ticket_number)
), m AS (
  SELECT DISTINCT s, p, CAST(date_trunc('month', d) AS DATE) AS month, CAST(date_trunc('month', min(d) OVER (PARTITION BY s, p)) AS DATE) AS cohort_month
  FROM t WHERE s <> '' AND p <> '' AND d IS NOT NULL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS vehicles
FROM m GROUP BY ALL
