-- The audit row logged after a load of the curated fact.
SELECT 'RENTALS_FINAL' AS table_name, TIMESTAMPTZ '2027-01-10 00:00:00+00' AS load_time, count(*) AS row_count, 'SUCCESS' AS status FROM rentals_final
