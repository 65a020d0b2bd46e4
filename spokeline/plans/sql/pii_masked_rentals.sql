-- Validated rentals with GPS masked for a non-admin role.
SELECT * REPLACE ('***MASKED***' AS start_gps, '***MASKED***' AS end_gps) FROM rentals_valid
