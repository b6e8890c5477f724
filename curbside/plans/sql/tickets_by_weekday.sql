-- Rows per ISO weekday (1 = Monday) of issue dates written as yyyy-MM-dd[THH:mm:ss] or MM/dd/yyyy.
SELECT CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS tickets
FROM (
  SELECT coalesce(
    CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN CAST(try_strptime(substr(issue_date, 1, 10), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END) AS d
  FROM citations
) t
WHERE d IS NOT NULL
GROUP BY 1
