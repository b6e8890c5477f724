-- The ten makes with the most tickets as a chart series, ties by make (NULLs last).
SELECT make AS label, count(ticket_number) AS value
FROM citations
GROUP BY make
ORDER BY value DESC, make ASC NULLS LAST
LIMIT 10
