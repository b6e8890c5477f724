-- Per issue month (yyyy-MM from yyyy-MM-dd[THH:mm:ss] or MM/dd/yyyy): rows and numeric fine total.
SELECT strftime(d, '%Y-%m') AS month, count(*) AS tickets,
  sum(CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN CAST(trim(fine_amount, ' ') AS DOUBLE) END) AS total_fine
FROM (
  SELECT fine_amount, coalesce(
    CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN CAST(try_strptime(substr(issue_date, 1, 10), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END) AS d
  FROM citations
) t
WHERE d IS NOT NULL
GROUP BY 1
