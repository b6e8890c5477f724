-- One copy of each distinct citation row.
SELECT DISTINCT * FROM citations
