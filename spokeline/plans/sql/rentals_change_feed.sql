-- Validated rentals changed between the snapshot before the cut and now.
SELECT change_type, rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec, distance_km, price, channel, start_gps, end_gps, _load_timestamp, speed_kmh, ultra_short_trip_flag, unrealistic_speed_flag, dq_status, validated_at FROM (
  SELECT CASE WHEN o.__in IS NULL THEN 'INSERT' WHEN n.__in IS NULL THEN 'DELETE'
              WHEN n.user_id IS DISTINCT FROM o.user_id OR n.bike_id IS DISTINCT FROM o.bike_id OR n.start_station_id IS DISTINCT FROM o.start_station_id OR n.end_station_id IS DISTINCT FROM o.end_station_id OR n.start_time IS DISTINCT FROM o.start_time OR n.end_time IS DISTINCT FROM o.end_time OR n.duration_sec IS DISTINCT FROM o.duration_sec OR n.distance_km IS DISTINCT FROM o.distance_km OR n.price IS DISTINCT FROM o.price OR n.channel IS DISTINCT FROM o.channel OR n.start_gps IS DISTINCT FROM o.start_gps OR n.end_gps IS DISTINCT FROM o.end_gps OR n.speed_kmh IS DISTINCT FROM o.speed_kmh OR n.ultra_short_trip_flag IS DISTINCT FROM o.ultra_short_trip_flag OR n.unrealistic_speed_flag IS DISTINCT FROM o.unrealistic_speed_flag OR n.dq_status IS DISTINCT FROM o.dq_status THEN 'UPDATE' END AS change_type,
  CASE WHEN n.__in IS NULL THEN o.rental_id ELSE n.rental_id END AS rental_id, CASE WHEN n.__in IS NULL THEN o.user_id ELSE n.user_id END AS user_id, CASE WHEN n.__in IS NULL THEN o.bike_id ELSE n.bike_id END AS bike_id, CASE WHEN n.__in IS NULL THEN o.start_station_id ELSE n.start_station_id END AS start_station_id, CASE WHEN n.__in IS NULL THEN o.end_station_id ELSE n.end_station_id END AS end_station_id, CASE WHEN n.__in IS NULL THEN o.start_time ELSE n.start_time END AS start_time, CASE WHEN n.__in IS NULL THEN o.end_time ELSE n.end_time END AS end_time, CASE WHEN n.__in IS NULL THEN o.duration_sec ELSE n.duration_sec END AS duration_sec, CASE WHEN n.__in IS NULL THEN o.distance_km ELSE n.distance_km END AS distance_km, CASE WHEN n.__in IS NULL THEN o.price ELSE n.price END AS price, CASE WHEN n.__in IS NULL THEN o.channel ELSE n.channel END AS channel, CASE WHEN n.__in IS NULL THEN o.start_gps ELSE n.start_gps END AS start_gps, CASE WHEN n.__in IS NULL THEN o.end_gps ELSE n.end_gps END AS end_gps, CASE WHEN n.__in IS NULL THEN o._load_timestamp ELSE n._load_timestamp END AS _load_timestamp, CASE WHEN n.__in IS NULL THEN o.speed_kmh ELSE n.speed_kmh END AS speed_kmh, CASE WHEN n.__in IS NULL THEN o.ultra_short_trip_flag ELSE n.ultra_short_trip_flag END AS ultra_short_trip_flag, CASE WHEN n.__in IS NULL THEN o.unrealistic_speed_flag ELSE n.unrealistic_speed_flag END AS unrealistic_speed_flag, CASE WHEN n.__in IS NULL THEN o.dq_status ELSE n.dq_status END AS dq_status, CASE WHEN n.__in IS NULL THEN o.validated_at ELSE n.validated_at END AS validated_at
  FROM (SELECT *, TRUE AS __in FROM rentals_valid) n
  FULL OUTER JOIN (SELECT *, TRUE AS __in FROM rentals_valid_before_cut) o ON n.rental_id IS NOT DISTINCT FROM o.rental_id)
WHERE change_type IS NOT NULL
