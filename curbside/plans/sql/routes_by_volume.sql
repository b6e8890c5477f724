-- Every route with its tickets and a distinct rank, busiest first.
SELECT route, tickets,
  CAST(row_number() OVER (ORDER BY tickets DESC, route ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT route, count(ticket_number) AS tickets FROM citations GROUP BY route) t
