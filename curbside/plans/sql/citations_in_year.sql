-- Citations whose issue date text starts with 2015.
SELECT * FROM citations WHERE starts_with(issue_date, '2015')
