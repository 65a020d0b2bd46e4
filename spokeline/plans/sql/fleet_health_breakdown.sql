-- Valid bikes per type by the first fleet-health test they fail.
SELECT bike_type, CASE WHEN status <> 'ACTIVE' THEN 'NOT_ACTIVE'
                       WHEN battery_level < 25 THEN 'LOW_BATTERY'
                       WHEN DATE '2027-01-10' - last_service_date > 180 THEN 'SERVICE_OVERDUE'
                       WHEN odometer_km > 8000 THEN 'HIGH_ODOMETER' ELSE 'HEALTHY' END AS health_reason,
       count(*) AS bikes
FROM bikes_valid WHERE dq_status = 'VALID' GROUP BY ALL
