-- Citations whose fine is NULL or exactly ''.
SELECT * FROM citations WHERE fine_amount IS NULL OR fine_amount = ''
