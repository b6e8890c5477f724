-- Long-form heat-map cells for every (route, description) pair present.
SELECT route AS rowid, violation_description AS columnid, count(ticket_number) AS value
FROM citations
GROUP BY route, violation_description
