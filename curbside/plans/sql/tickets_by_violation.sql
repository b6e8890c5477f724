-- Tickets per violation description, NULL included.
SELECT violation_description, count(ticket_number) AS tickets FROM citations GROUP BY violation_description
