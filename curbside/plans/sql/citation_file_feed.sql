-- Every citation as a comma-separated record that quotes only where it must.
WITH f AS (
  SELECT list_transform(
    [ticket_number, issue_date, issue_time, meter_id, marked_time, rp_state_plate, plate_expiry_date, vin, make, body_style,
     color, location, route, agency, violation_code, violation_description, fine_amount, latitude, longitude],
    lambda x: CASE WHEN regexp_matches(x, '[",\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE coalesce(x, '') END) AS fields
  FROM citations
)
SELECT list_aggregate(fields, 'string_agg', ',') AS value FROM f
