-- One cell per listed (route, description) pair, a pair listed twice giving its cell twice.
SELECT c.rowid, c.columnid, c.value
FROM heatmap_pairs p
JOIN (
  SELECT route AS rowid, violation_description AS columnid, count(ticket_number) AS value
  FROM citations
  GROUP BY route, violation_description
) c ON c.rowid = p.route AND c.columnid = p.violation_description
