-- The ten routes with the most tickets as a chart series, ties by route (NULLs last).
SELECT route AS label, count(ticket_number) AS value
FROM citations
GROUP BY route
ORDER BY value DESC, route ASC NULLS LAST
LIMIT 10
