-- Rows whose numeric fine differs from the most frequent fine of their code (ties: smaller).
WITH priced AS (
  SELECT ticket_number, violation_code, fine_amount,
    CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(fine_amount, ' ') AS DOUBLE) END AS fine
  FROM citations
), usual AS (
  SELECT violation_code, fine AS usual_fine FROM (
    SELECT violation_code, fine, row_number() OVER (PARTITION BY violation_code ORDER BY count(*) DESC, fine) AS r
    FROM priced WHERE violation_code IS NOT NULL AND fine IS NOT NULL
    GROUP BY violation_code, fine
  ) x WHERE r = 1
)
SELECT p.ticket_number, p.violation_code, p.fine_amount, p.fine, u.usual_fine
FROM priced p JOIN usual u USING (violation_code)
WHERE p.fine IS NOT NULL AND p.fine <> u.usual_fine
