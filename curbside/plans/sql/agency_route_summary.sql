-- Per agency: tickets, numeric fine total and distinct non-NULL routes.
SELECT agency, count(ticket_number) AS tickets,
  sum(CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN CAST(trim(fine_amount, ' ') AS DOUBLE) END) AS total_fine,
  count(DISTINCT route) AS routes
FROM citations
GROUP BY agency
