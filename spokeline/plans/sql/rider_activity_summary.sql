-- Per valid rider: rentals, spend, first and last ride, flagged rides, recent activity.
SELECT u.user_id, count(f.rental_id)::BIGINT AS rentals,
       round(sum(f.price::DECIMAL(38, 6)), 2)::DOUBLE AS total_spend,
       min(f.start_time) AS first_start, max(f.start_time) AS last_start,
       count(*) FILTER (WHERE f.is_flagged)::BIGINT AS flagged_rentals,
       coalesce(bool_or(f.start_time >= TIMESTAMP '2026-12-11 00:00:00'), FALSE) AS active_30d
FROM users_valid u LEFT JOIN rentals_final f ON f.user_id = u.user_id
WHERE u.dq_status = 'VALID' GROUP BY u.user_id
