-- Active and dormant valid riders at each month start.
SELECT d AS as_of_date, active_count, total_count - active_count AS dormant_count, total_count,
       CASE WHEN (total_count) > 0 THEN floor((20000 * (active_count) + (total_count)) / (2 * (total_count)))::BIGINT / 100.0 END AS active_rider_engagement_ratio FROM (
  SELECT d.d, count(u.user_id) AS total_count,
         count(u.user_id) FILTER (WHERE EXISTS (SELECT 1 FROM rentals_final f WHERE f.user_id = u.user_id
            AND f.start_time >= d.d::TIMESTAMP - INTERVAL 30 DAY AND f.start_time < d.d::TIMESTAMP)) AS active_count
  FROM (SELECT unnest(generate_series(DATE '2025-08-01', DATE '2027-01-01', INTERVAL 1 MONTH))::DATE AS d) d
  LEFT JOIN users_valid u ON u.dq_status = 'VALID' AND u.registration_date <= d.d
  GROUP BY d.d)
