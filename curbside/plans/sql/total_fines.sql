-- Sum of numeric fines (trimmed text that is a decimal number) and millions to 1 place.
SELECT total_fine, round(total_fine / 1000000.0, 1) AS millions
FROM (
  SELECT sum(CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(trim(fine_amount, ' ') AS DOUBLE) END) AS total_fine
  FROM citations
) t
