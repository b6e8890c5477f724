-- Citations whose fine is present (any text, even empty).
SELECT * FROM citations WHERE fine_amount IS NOT NULL
