-- Validated riders with email and phone masked for a non-admin role.
SELECT * REPLACE ('***MASKED***' AS email, '***MASKED***' AS phone) FROM users_valid
