-- Share of valid stations with at least one bike and one free dock.
SELECT count(*) FILTER (WHERE coalesce(b.bikes, 0) >= 1 AND coalesce(b.bikes, 0) <= s.capacity - 1) AS available_stations,
       count(*) AS total_stations,
       CASE WHEN (count(*)) > 0 THEN floor((20000 * (count(*) FILTER (WHERE coalesce(b.bikes, 0) >= 1 AND coalesce(b.bikes, 0) <= s.capacity - 1)) + (count(*))) / (2 * (count(*))))::BIGINT / 100.0 END AS station_availability_pct
FROM stations_valid s LEFT JOIN (
  SELECT end_station_id, count(*) AS bikes FROM (
    SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY end_time DESC, rental_id DESC) AS rn
    FROM rentals_final WHERE dq_status = 'VALID' AND end_time IS NOT NULL AND end_time <= TIMESTAMP '2027-01-10 00:00:00')
  WHERE rn = 1 GROUP BY end_station_id) b ON b.end_station_id = s.station_id
WHERE s.dq_status = 'VALID'
