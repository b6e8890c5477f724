-- Data rows of the six report folders written from one read of the citations.
SELECT 'top_routes' AS report, CAST(least(10, (SELECT count(*) FROM (SELECT DISTINCT route FROM citations) r)) AS BIGINT) AS rows
UNION ALL SELECT 'violation_heatmap', (SELECT count(*) FROM (
  SELECT DISTINCT route, violation_description FROM citations
  WHERE route IN ('00600', '00500', '00402', '00401')
    AND violation_description IN ('NO PARK/STREET CLEAN', 'METER EXP.', 'RED ZONE', 'PREFERENTIAL PARKING', 'DISPLAY OF TABS')) h)
UNION ALL SELECT 'top_make_colors', CAST(least(5, (SELECT count(*) FROM (SELECT DISTINCT make, color FROM citations) p)) AS BIGINT)
UNION ALL SELECT 'total_tickets', 1
UNION ALL SELECT 'tickets_by_year', 4
UNION ALL SELECT 'total_fines', 1
