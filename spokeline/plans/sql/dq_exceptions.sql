-- Invalid records and every reason a rental was lost or flagged by validation.
SELECT 'stations_valid' AS table_name, station_id AS record_id, dq_reason FROM stations_valid WHERE dq_status = 'INVALID'
UNION ALL SELECT 'bikes_valid', bike_id, dq_reason FROM bikes_valid WHERE dq_status = 'INVALID'
UNION ALL SELECT 'users_valid', user_id, dq_reason FROM users_valid WHERE dq_status = 'INVALID'
UNION ALL SELECT 'rentals', rental_id, 'INVALID_RENTAL' FROM rentals_valid WHERE dq_status = 'INVALID'
UNION ALL SELECT 'rentals', r.rental_id, x.reason FROM rentals_latest r,
  LATERAL (SELECT unnest([
    CASE WHEN r.rental_id IS NULL THEN 'MISSING_ID' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM users_valid u WHERE u.user_id = r.user_id) THEN 'MISSING_USER' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM bikes_valid b WHERE b.bike_id = r.bike_id) THEN 'MISSING_BIKE' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM stations_valid s WHERE s.station_id = r.start_station_id) THEN 'MISSING_START_STATION' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM stations_valid s WHERE s.station_id = r.end_station_id) THEN 'MISSING_END_STATION' END,
    CASE WHEN EXISTS (SELECT 1 FROM users_valid u WHERE u.user_id = r.user_id AND u.dq_status = 'INVALID') THEN 'INVALID_USER' END,
    CASE WHEN EXISTS (SELECT 1 FROM bikes_valid b WHERE b.bike_id = r.bike_id AND b.dq_status = 'INVALID') THEN 'INVALID_BIKE' END,
    CASE WHEN EXISTS (SELECT 1 FROM stations_valid s WHERE s.station_id = r.start_station_id AND s.dq_status = 'INVALID') THEN 'INVALID_START_STATION' END
  ]) AS reason) x WHERE x.reason IS NOT NULL
