-- Row counts of the four validated tables by quality status and reason.
SELECT table_name, dq_status, dq_reason, count(*) AS row_count FROM (
  SELECT 'stations_valid' AS table_name, dq_status, dq_reason FROM stations_valid
  UNION ALL SELECT 'bikes_valid', dq_status, dq_reason FROM bikes_valid
  UNION ALL SELECT 'users_valid', dq_status, dq_reason FROM users_valid
  UNION ALL SELECT 'rentals_valid', dq_status, NULL FROM rentals_valid)
GROUP BY table_name, dq_status, dq_reason
