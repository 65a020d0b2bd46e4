-- Initial curated fact: every validated rental with a key, flagged by the anomaly rules.
SELECT * FROM rentals_final
