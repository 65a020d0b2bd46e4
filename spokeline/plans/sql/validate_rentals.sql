-- Validated rentals: typed, latest record per rental, valid parents, speed and flags.
SELECT * FROM rentals_valid
