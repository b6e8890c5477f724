-- Tickets and numeric fine total per vehicle make.
SELECT make, count(ticket_number) AS tickets,
  sum(CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN CAST(trim(fine_amount, ' ') AS DOUBLE) END) AS total_fine
FROM citations
GROUP BY make
