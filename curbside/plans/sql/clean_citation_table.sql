-- Distinct citations with a numeric fine, typed and tidied.
WITH d AS (SELECT DISTINCT * FROM citations), n AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fine_amount, ' ') AS DOUBLE) END AS fine,
    CASE WHEN regexp_full_match(trim(latitude, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude, ' ') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(longitude, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude, ' ') AS DOUBLE) END AS lon,
    split_part(trim(issue_date, ' '), 'T', 1) AS day,
    CASE WHEN regexp_full_match(trim(issue_time, ' '), '[0-9]{1,4}') THEN CAST(trim(issue_time, ' ') AS INTEGER) END AS hhmm
  FROM d
)
SELECT nullif(upper(trim(ticket_number, ' ')), '') AS ticket_number,
  CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(trim(issue_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(day, '%m/%d/%Y') AS DATE) END AS issue_date,
  CASE WHEN hhmm < 2400 AND hhmm % 100 < 60 THEN CAST(hhmm // 100 * 60 + hhmm % 100 AS INTEGER) END AS issue_minute,
  nullif(upper(trim(meter_id, ' ')), '') AS meter_id, nullif(upper(trim(marked_time, ' ')), '') AS marked_time,
  nullif(upper(trim(rp_state_plate, ' ')), '') AS rp_state_plate, nullif(upper(trim(plate_expiry_date, ' ')), '') AS plate_expiry_date,
  nullif(upper(trim(vin, ' ')), '') AS vin, nullif(upper(trim(make, ' ')), '') AS make, nullif(upper(trim(body_style, ' ')), '') AS body_style,
  nullif(upper(trim(color, ' ')), '') AS color, nullif(upper(trim(location, ' ')), '') AS location, nullif(upper(trim(route, ' ')), '') AS route,
  nullif(upper(trim(agency, ' ')), '') AS agency, nullif(upper(trim(violation_code, ' ')), '') AS violation_code,
  nullif(upper(trim(violation_description, ' ')), '') AS violation_description,
  fine AS fine_amount, CASE WHEN lat <> 99999 THEN lat END AS latitude, CASE WHEN lon <> 99999 THEN lon END AS longitude
FROM n
WHERE fine IS NOT NULL
