-- Heat-map cells of the default routes and descriptions, by rowid then columnid.
SELECT route AS rowid, violation_description AS columnid, count(ticket_number) AS value
FROM citations
WHERE route IN ('00600', '00500', '00402', '00401')
  AND violation_description IN ('NO PARK/STREET CLEAN', 'METER EXP.', 'RED ZONE', 'PREFERENTIAL PARKING', 'DISPLAY OF TABS')
GROUP BY route, violation_description
ORDER BY rowid, columnid
