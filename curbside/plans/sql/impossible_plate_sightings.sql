-- All pairs of tickets of one vehicle that are too far apart for the time between them.
WITH n AS (
  SELECT ticket_number, upper(trim(rp_state_plate, ' ')) AS plate_state, upper(trim(plate_number, ' ')) AS plate_number,
    CASE WHEN regexp_full_match(split_part(issue_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(split_part(issue_date, 'T', 1), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(issue_time, ' '), '[0-9]{1,4}') THEN CAST(trim(issue_time, ' ') AS INTEGER) END AS hhmm,
    CASE WHEN regexp_full_match(trim(latitude, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude, ' ') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(longitude, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude, ' ') AS DOUBLE) END AS lon
  FROM citations JOIN citation_plates USING (ticket_number)
), s AS (
  SELECT DISTINCT plate_state, plate_number, ticket_number, lat, lon, CAST(d AS TIMESTAMP) + to_minutes(hhmm // 100 * 60 + hhmm % 100) AS t
  FROM n WHERE plate_state <> '' AND plate_number <> '' AND d IS NOT NULL AND hhmm < 2400 AND hhmm % 100 < 60 AND lat <> 99999 AND lon <> 99999
)
SELECT a.plate_state, a.plate_number, a.ticket_number AS first_ticket, CAST(a.t AS TIMESTAMPTZ) AS first_time,
  b.ticket_number AS second_ticket, CAST(b.t AS TIMESTAMPTZ) AS second_time, sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) AS distance
FROM s a JOIN s b USING (plate_state, plate_number)
WHERE a.ticket_number <> b.ticket_number AND (a.t < b.t OR a.t = b.t AND a.ticket_number < b.ticket_number)
  AND sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) > 5280 * (date_diff('minute', a.t, b.t) + 1)
