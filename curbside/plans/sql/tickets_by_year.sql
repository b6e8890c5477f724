-- Rows dated in each of 2015-2018 by the date text prefix, with millions (3 places).
SELECT CAST(y AS INTEGER) AS year,
  CAST(count(c.issue_date) AS BIGINT) AS tickets,
  ((count(c.issue_date) + 500) // 1000) / 1000.0 AS millions
FROM (VALUES (2015), (2016), (2017), (2018)) v(y)
LEFT JOIN citations c ON starts_with(c.issue_date, CAST(v.y AS VARCHAR))
GROUP BY y
