-- Per route and issue month: tickets, previous calendar month's tickets (0 if none), change.
WITH dated AS (
  SELECT route, ticket_number, date_trunc('month', coalesce(
    CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN CAST(try_strptime(substr(issue_date, 1, 10), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END)) AS m
  FROM citations
), monthly AS (
  SELECT route, m, count(ticket_number) AS tickets FROM dated WHERE m IS NOT NULL GROUP BY route, m
)
SELECT a.route, strftime(a.m, '%Y-%m') AS month, a.tickets,
  coalesce(b.tickets, 0) AS previous, a.tickets - coalesce(b.tickets, 0) AS change
FROM monthly a
LEFT JOIN monthly b ON b.route IS NOT DISTINCT FROM a.route AND b.m = a.m - INTERVAL 1 MONTH
