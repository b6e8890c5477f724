-- Rows, tickets and numeric fines per group of the heat-map, make and colour, and year reports.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(fine_amount, ' ') AS DOUBLE) END AS fine
  FROM citations
), g AS (
  SELECT 'heatmap' AS report, route AS rowid, violation_description AS columnid, ticket_number, fine FROM c
  UNION ALL SELECT 'make_color', make, color, ticket_number, fine FROM c
  UNION ALL SELECT 'year', CASE WHEN regexp_matches(issue_date, '^[0-9]{4}') THEN substr(issue_date, 1, 4) END, NULL, ticket_number, fine FROM c
)
SELECT report, rowid, columnid, count(*) AS rows, count(ticket_number) AS tickets, sum(fine) AS total_fine
FROM g
GROUP BY ALL
