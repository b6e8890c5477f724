-- Per window, messages per ticket (text before the first comma).
SELECT to_timestamp(((epoch_us(ts) // 2000000) + 1 + i) * 2) AS window_end, split_part(value, ',', 1) AS ticket_number, count(*) AS occurrences
FROM citation_lines, unnest(range(5)) r(i)
GROUP BY window_end, ticket_number
