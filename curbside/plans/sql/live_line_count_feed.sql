-- Bare message count per window.
SELECT to_timestamp(((epoch_us(ts) // 2000000) + 1 + i) * 2) AS window_end, CAST(count(*) AS VARCHAR) AS value
FROM citation_lines, unnest(range(5)) r(i)
GROUP BY window_end
