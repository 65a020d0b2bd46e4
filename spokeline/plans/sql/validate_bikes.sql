-- Validated bikes: cleaned, latest record per bike, labelled, with maintenance flags.
SELECT * FROM bikes_valid
