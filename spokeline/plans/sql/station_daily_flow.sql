-- Departures, arrivals and net flow per station and day over VALID fact rows.
SELECT station_id, day, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals,
       (sum(a) - sum(d))::BIGINT AS net FROM (
  SELECT start_station_id AS station_id, start_time::DATE AS day, 1 AS d, 0 AS a FROM rentals_final
  WHERE dq_status = 'VALID' AND start_station_id IS NOT NULL AND start_time IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_time::DATE, 0, 1 FROM rentals_final
  WHERE dq_status = 'VALID' AND end_station_id IS NOT NULL AND end_time IS NOT NULL)
GROUP BY station_id, day
