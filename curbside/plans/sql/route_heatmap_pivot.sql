-- The default heat map as one row per route and one column per description.
SELECT route,
  CAST(sum(CASE WHEN violation_description = 'NO PARK/STREET CLEAN' THEN n END) AS BIGINT) AS no_park_street_clean,
  CAST(sum(CASE WHEN violation_description = 'METER EXP.' THEN n END) AS BIGINT) AS meter_exp,
  CAST(sum(CASE WHEN violation_description = 'RED ZONE' THEN n END) AS BIGINT) AS red_zone,
  CAST(sum(CASE WHEN violation_description = 'PREFERENTIAL PARKING' THEN n END) AS BIGINT) AS preferential_parking,
  CAST(sum(CASE WHEN violation_description = 'DISPLAY OF TABS' THEN n END) AS BIGINT) AS display_of_tabs
FROM (
  SELECT route, violation_description, count(ticket_number) AS n FROM citations
  WHERE route IN ('00600', '00500', '00402', '00401')
    AND violation_description IN ('NO PARK/STREET CLEAN', 'METER EXP.', 'RED ZONE', 'PREFERENTIAL PARKING', 'DISPLAY OF TABS')
  GROUP BY route, violation_description
) t
GROUP BY route
