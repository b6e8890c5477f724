-- Citations with violation code 88.13B+.
SELECT * FROM citations WHERE violation_code IN ('88.13B+')
