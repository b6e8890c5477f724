-- The five make/colour pairs with the most tickets, labelled MAKE_COLOR (NULL if a part is NULL).
SELECT make || '_' || color AS label, value
FROM (
  SELECT make, color, count(ticket_number) AS value
  FROM citations
  GROUP BY make, color
  ORDER BY value DESC, make ASC NULLS LAST, color ASC NULLS LAST
  LIMIT 5
) t
