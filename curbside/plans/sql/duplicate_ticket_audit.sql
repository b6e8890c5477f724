-- Tickets on two or more rows with their row count and number of distinct rows.
SELECT ticket_number, count(*) AS rows, count(DISTINCT c) AS distinct_rows
FROM (SELECT ticket_number, citations AS c FROM citations WHERE ticket_number IS NOT NULL) t
GROUP BY ticket_number
HAVING count(*) >= 2
