-- Validated stations: cleaned, latest record per station, labelled by ordered rules.
SELECT * FROM stations_valid
