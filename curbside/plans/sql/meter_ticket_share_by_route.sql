-- Per route: rows, rows with a meter id that is not blank, and their share.
SELECT route, count(*) AS rows,
  count(*) FILTER (WHERE meter_id IS NOT NULL AND NOT regexp_full_match(meter_id, ' *')) AS metered,
  count(*) FILTER (WHERE meter_id IS NOT NULL AND NOT regexp_full_match(meter_id, ' *')) / count(*) AS share
FROM citations
GROUP BY route
