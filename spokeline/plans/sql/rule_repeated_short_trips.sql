-- Short trips of riders with at least two trips under two minutes.
SELECT rental_id, user_id, short_trips, 'HIGH' AS severity FROM (
  SELECT rental_id, user_id, count(*) OVER (PARTITION BY user_id) AS short_trips
  FROM rentals_valid WHERE duration_sec IS NOT NULL AND duration_sec < 120)
WHERE short_trips >= 2
