-- The twenty violation descriptions with the most tickets.
SELECT violation_description, count(ticket_number) AS tickets
FROM citations
GROUP BY violation_description
ORDER BY tickets DESC, violation_description ASC NULLS LAST
LIMIT 20
