-- Validated stations changed between the snapshot before the cut and now.
SELECT change_type, station_id, station_name, latitude, longitude, capacity, neighborhood, city_zone, install_date, status, dq_status, dq_reason, validated_at FROM (
  SELECT CASE WHEN o.__in IS NULL THEN 'INSERT' WHEN n.__in IS NULL THEN 'DELETE'
              WHEN n.station_name IS DISTINCT FROM o.station_name OR n.latitude IS DISTINCT FROM o.latitude OR n.longitude IS DISTINCT FROM o.longitude OR n.capacity IS DISTINCT FROM o.capacity OR n.neighborhood IS DISTINCT FROM o.neighborhood OR n.city_zone IS DISTINCT FROM o.city_zone OR n.install_date IS DISTINCT FROM o.install_date OR n.status IS DISTINCT FROM o.status OR n.dq_status IS DISTINCT FROM o.dq_status OR n.dq_reason IS DISTINCT FROM o.dq_reason THEN 'UPDATE' END AS change_type,
  CASE WHEN n.__in IS NULL THEN o.station_id ELSE n.station_id END AS station_id, CASE WHEN n.__in IS NULL THEN o.station_name ELSE n.station_name END AS station_name, CASE WHEN n.__in IS NULL THEN o.latitude ELSE n.latitude END AS latitude, CASE WHEN n.__in IS NULL THEN o.longitude ELSE n.longitude END AS longitude, CASE WHEN n.__in IS NULL THEN o.capacity ELSE n.capacity END AS capacity, CASE WHEN n.__in IS NULL THEN o.neighborhood ELSE n.neighborhood END AS neighborhood, CASE WHEN n.__in IS NULL THEN o.city_zone ELSE n.city_zone END AS city_zone, CASE WHEN n.__in IS NULL THEN o.install_date ELSE n.install_date END AS install_date, CASE WHEN n.__in IS NULL THEN o.status ELSE n.status END AS status, CASE WHEN n.__in IS NULL THEN o.dq_status ELSE n.dq_status END AS dq_status, CASE WHEN n.__in IS NULL THEN o.dq_reason ELSE n.dq_reason END AS dq_reason, CASE WHEN n.__in IS NULL THEN o.validated_at ELSE n.validated_at END AS validated_at
  FROM (SELECT *, TRUE AS __in FROM stations_valid) n
  FULL OUTER JOIN (SELECT *, TRUE AS __in FROM stations_valid_before_cut) o ON n.station_id IS NOT DISTINCT FROM o.station_id)
WHERE change_type IS NOT NULL
