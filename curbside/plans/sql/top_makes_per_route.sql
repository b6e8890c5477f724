-- For each route the three makes with the most tickets.
SELECT route, rank, make, tickets FROM (
  SELECT route, make, tickets,
    CAST(row_number() OVER (PARTITION BY route ORDER BY tickets DESC, make ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT route, make, count(ticket_number) AS tickets FROM citations GROUP BY route, make) t
) r
WHERE rank <= 3
