-- Heat map of the 4 busiest non-NULL routes against the 5 commonest non-NULL descriptions.
WITH top_routes AS (
  SELECT route FROM citations WHERE route IS NOT NULL
  GROUP BY route ORDER BY count(ticket_number) DESC, route LIMIT 4
), top_descriptions AS (
  SELECT violation_description FROM citations WHERE violation_description IS NOT NULL
  GROUP BY violation_description ORDER BY count(ticket_number) DESC, violation_description LIMIT 5
)
SELECT route AS rowid, violation_description AS columnid, count(ticket_number) AS value
FROM citations
WHERE route IN (SELECT route FROM top_routes)
  AND violation_description IN (SELECT violation_description FROM top_descriptions)
GROUP BY route, violation_description
