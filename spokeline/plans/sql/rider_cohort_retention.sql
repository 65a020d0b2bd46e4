-- Valid riders by registration month and the share riding in each later month.
SELECT c.cohort_month, a.activity_month, datediff('month', c.cohort_month, a.activity_month)::INTEGER AS months_since,
       s.cohort_size, count(*) AS active_riders,
       CASE WHEN (s.cohort_size) > 0 THEN floor((20000 * (count(*)) + (s.cohort_size)) / (2 * (s.cohort_size)))::BIGINT / 100.0 END AS retention_pct
FROM (SELECT DISTINCT user_id, date_trunc('month', start_time)::DATE AS activity_month FROM rentals_final WHERE start_time IS NOT NULL) a
JOIN (SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month FROM users_valid
      WHERE dq_status = 'VALID' AND registration_date IS NOT NULL) c ON c.user_id = a.user_id
JOIN (SELECT date_trunc('month', registration_date)::DATE AS cohort_month, count(*) AS cohort_size FROM users_valid
      WHERE dq_status = 'VALID' AND registration_date IS NOT NULL GROUP BY 1) s ON s.cohort_month = c.cohort_month
WHERE a.activity_month >= c.cohort_month GROUP BY c.cohort_month, a.activity_month, s.cohort_size
