-- Rows per hour of day from HHMM issue time text; malformed times left out.
SELECT CAST(v // 100 AS INTEGER) AS hour, count(*) AS tickets
FROM (SELECT CASE WHEN regexp_full_match(issue_time, '[0-9]{1,4}') THEN CAST(issue_time AS INTEGER) END AS v FROM citations) t
WHERE v IS NOT NULL AND v // 100 < 24 AND v % 100 < 60
GROUP BY 1
