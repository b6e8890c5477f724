-- All rows, rows with a ticket and distinct ticket texts.
SELECT count(*) AS rows, count(ticket_number) AS tickets, count(DISTINCT ticket_number) AS distinct_tickets
FROM citations
