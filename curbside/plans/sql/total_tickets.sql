-- All tickets, and in millions rounded half up to 3 places.
SELECT count(ticket_number) AS tickets, ((count(ticket_number) + 500) // 1000) / 1000.0 AS millions
FROM citations
