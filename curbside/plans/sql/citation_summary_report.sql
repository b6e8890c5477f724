-- Headline figures: tickets, rows dated 2015 and 2017, numeric fine total, each in millions.
SELECT tickets, ((tickets + 500) // 1000) / 1000.0 AS tickets_millions,
  tickets_2015, ((tickets_2015 + 500) // 1000) / 1000.0 AS millions_2015,
  tickets_2017, ((tickets_2017 + 500) // 1000) / 1000.0 AS millions_2017,
  total_fine, round(total_fine / 1000000.0, 1) AS fine_millions
FROM (
  SELECT count(ticket_number) AS tickets,
    count(*) FILTER (WHERE starts_with(issue_date, '2015')) AS tickets_2015,
    count(*) FILTER (WHERE starts_with(issue_date, '2017')) AS tickets_2017,
    sum(CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(fine_amount, ' ') AS DOUBLE) END) AS total_fine
  FROM citations
) t
