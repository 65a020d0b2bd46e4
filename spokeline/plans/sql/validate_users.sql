-- Validated riders: cleaned contact data, latest record per rider, labelled, with flags.
SELECT * FROM users_valid
