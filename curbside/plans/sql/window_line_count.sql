-- Messages per 10 s window sliding by 2 s.
SELECT to_timestamp(((epoch_us(ts) // 2000000) + 1 + i) * 2) AS window_end, count(*) AS tickets
FROM citation_lines, unnest(range(5)) r(i)
GROUP BY window_end
