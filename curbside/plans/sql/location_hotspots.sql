-- The 20 streets (location without house number, trimmed, upper case) with the most tickets.
SELECT street, count(ticket_number) AS tickets
FROM (SELECT upper(trim(regexp_replace(location, '^\s*[0-9]+[A-Za-z]?\s+', ''))) AS street, ticket_number FROM citations) t
WHERE street IS NOT NULL AND street <> ''
GROUP BY street
ORDER BY tickets DESC, street
LIMIT 20
