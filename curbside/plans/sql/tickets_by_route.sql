-- Tickets per route, NULL route included.
SELECT route, count(ticket_number) AS tickets FROM citations GROUP BY route
