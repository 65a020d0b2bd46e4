-- Valid stations with impossible coordinates.
SELECT station_id, latitude, longitude FROM stations_valid
WHERE dq_status = 'VALID' AND (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180)
