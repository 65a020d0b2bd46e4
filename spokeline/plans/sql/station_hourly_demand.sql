-- Departures and arrivals per station, weekday and hour over VALID fact rows.
SELECT station_id, weekday, hour, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals FROM (
  SELECT start_station_id AS station_id, (dayofweek(start_time) + 1)::INTEGER AS weekday, hour(start_time)::INTEGER AS hour, 1 AS d, 0 AS a
  FROM rentals_final WHERE dq_status = 'VALID' AND start_station_id IS NOT NULL AND start_time IS NOT NULL
  UNION ALL
  SELECT end_station_id, (dayofweek(end_time) + 1)::INTEGER, hour(end_time)::INTEGER, 0, 1
  FROM rentals_final WHERE dq_status = 'VALID' AND end_station_id IS NOT NULL AND end_time IS NOT NULL)
GROUP BY station_id, weekday, hour
