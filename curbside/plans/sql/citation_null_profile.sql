-- Per column: NULL values, blank values ('' or spaces only) and distinct non-NULL values.
SELECT column_name,
  count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE regexp_full_match(value, ' *')) AS blank_values,
  count(DISTINCT value) AS distinct_values
FROM citations UNPIVOT INCLUDE NULLS (value FOR column_name IN (
  ticket_number, issue_date, issue_time, meter_id, marked_time, rp_state_plate, plate_expiry_date,
  vin, make, body_style, color, location, route, agency, violation_code, violation_description,
  fine_amount, latitude, longitude))
GROUP BY column_name
