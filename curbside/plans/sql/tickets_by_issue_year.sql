-- Rows per year for every year present, when the date text starts with four digits.
SELECT CAST(substr(issue_date, 1, 4) AS INTEGER) AS year, count(*) AS tickets
FROM citations
WHERE regexp_matches(issue_date, '^[0-9]{4}')
GROUP BY 1
