-- Current-state station dimension from valid stations.
SELECT station_id, station_name, city_zone, capacity, status = 'ACTIVE' AS is_active FROM stations_valid WHERE dq_status = 'VALID'
