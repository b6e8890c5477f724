-- The citation table after a CSV round trip: empty fields read back as NULL.
SELECT ticket_number, issue_date, issue_time, meter_id, marked_time, rp_state_plate, plate_expiry_date,
  vin, make, body_style, color, location, route, agency, violation_code, violation_description,
  nullif(fine_amount, '') AS fine_amount, latitude, longitude
FROM citations
