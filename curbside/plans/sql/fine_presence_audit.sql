-- Rows kept by the NOT NULL fine filter whose fine is still the empty string.
SELECT * FROM citations WHERE fine_amount IS NOT NULL AND fine_amount = ''
