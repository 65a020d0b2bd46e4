-- Validated bikes changed between the snapshot before the cut and now.
SELECT change_type, bike_id, bike_type, status, purchase_date, last_service_date, odometer_km, battery_level, firmware_version, dq_status, dq_reason, low_battery_flag, high_usage_flag, service_overdue_flag, firmware_issue_flag, validated_at FROM (
  SELECT CASE WHEN o.__in IS NULL THEN 'INSERT' WHEN n.__in IS NULL THEN 'DELETE'
              WHEN n.bike_type IS DISTINCT FROM o.bike_type OR n.status IS DISTINCT FROM o.status OR n.purchase_date IS DISTINCT FROM o.purchase_date OR n.last_service_date IS DISTINCT FROM o.last_service_date OR n.odometer_km IS DISTINCT FROM o.odometer_km OR n.battery_level IS DISTINCT FROM o.battery_level OR n.firmware_version IS DISTINCT FROM o.firmware_version OR n.dq_status IS DISTINCT FROM o.dq_status OR n.dq_reason IS DISTINCT FROM o.dq_reason OR n.low_battery_flag IS DISTINCT FROM o.low_battery_flag OR n.high_usage_flag IS DISTINCT FROM o.high_usage_flag OR n.service_overdue_flag IS DISTINCT FROM o.service_overdue_flag OR n.firmware_issue_flag IS DISTINCT FROM o.firmware_issue_flag THEN 'UPDATE' END AS change_type,
  CASE WHEN n.__in IS NULL THEN o.bike_id ELSE n.bike_id END AS bike_id, CASE WHEN n.__in IS NULL THEN o.bike_type ELSE n.bike_type END AS bike_type, CASE WHEN n.__in IS NULL THEN o.status ELSE n.status END AS status, CASE WHEN n.__in IS NULL THEN o.purchase_date ELSE n.purchase_date END AS purchase_date, CASE WHEN n.__in IS NULL THEN o.last_service_date ELSE n.last_service_date END AS last_service_date, CASE WHEN n.__in IS NULL THEN o.odometer_km ELSE n.odometer_km END AS odometer_km, CASE WHEN n.__in IS NULL THEN o.battery_level ELSE n.battery_level END AS battery_level, CASE WHEN n.__in IS NULL THEN o.firmware_version ELSE n.firmware_version END AS firmware_version, CASE WHEN n.__in IS NULL THEN o.dq_status ELSE n.dq_status END AS dq_status, CASE WHEN n.__in IS NULL THEN o.dq_reason ELSE n.dq_reason END AS dq_reason, CASE WHEN n.__in IS NULL THEN o.low_battery_flag ELSE n.low_battery_flag END AS low_battery_flag, CASE WHEN n.__in IS NULL THEN o.high_usage_flag ELSE n.high_usage_flag END AS high_usage_flag, CASE WHEN n.__in IS NULL THEN o.service_overdue_flag ELSE n.service_overdue_flag END AS service_overdue_flag, CASE WHEN n.__in IS NULL THEN o.firmware_issue_flag ELSE n.firmware_issue_flag END AS firmware_issue_flag, CASE WHEN n.__in IS NULL THEN o.validated_at ELSE n.validated_at END AS validated_at
  FROM (SELECT *, TRUE AS __in FROM bikes_valid) n
  FULL OUTER JOIN (SELECT *, TRUE AS __in FROM bikes_valid_before_cut) o ON n.bike_id IS NOT DISTINCT FROM o.bike_id)
WHERE change_type IS NOT NULL
