-- Valid bikes that need work, with every reason and days since service.
SELECT bike_id, bike_type, status, reasons, days_since_service FROM (
  SELECT bike_id, bike_type, status,
         list_filter([CASE WHEN low_battery_flag = 1 THEN 'LOW_BATTERY' END, CASE WHEN high_usage_flag = 1 THEN 'HIGH_USAGE' END,
                      CASE WHEN service_overdue_flag = 1 THEN 'SERVICE_OVERDUE' END, CASE WHEN firmware_issue_flag = 1 THEN 'FIRMWARE_ISSUE' END], lambda x: x IS NOT NULL) AS reasons,
         (DATE '2027-01-10' - last_service_date)::INTEGER AS days_since_service
  FROM bikes_valid WHERE dq_status = 'VALID')
WHERE len(reasons) > 0
