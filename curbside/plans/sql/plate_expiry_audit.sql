-- Per plate state: rows, NULL expiry texts, and non-NULL texts that are not YYYYMM with month 01-12.
SELECT rp_state_plate, count(*) AS rows,
  count(*) FILTER (WHERE plate_expiry_date IS NULL) AS missing,
  count(*) FILTER (WHERE plate_expiry_date IS NOT NULL
                   AND NOT regexp_full_match(plate_expiry_date, '[0-9]{4}(0[1-9]|1[0-2])')) AS invalid
FROM citations
GROUP BY rp_state_plate
