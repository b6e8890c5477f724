-- Every distinct make, NULL included.
SELECT DISTINCT make FROM citations
