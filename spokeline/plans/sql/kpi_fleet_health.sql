-- KPI 4: share of valid bikes healthy by status, battery, service age and odometer.
SELECT count(*) FILTER (WHERE healthy) AS healthy_bikes, count(*) AS total_bikes,
       CASE WHEN count(*) > 0 THEN floor((20000 * (count(*) FILTER (WHERE healthy)) + (count(*))) / (2 * (count(*))))::BIGINT / 100.0 END AS fleet_health_index
FROM (SELECT NOT (status <> 'ACTIVE' OR coalesce(battery_level < 25, FALSE)
                  OR coalesce(DATE '2027-01-10' - last_service_date > 180, FALSE)
                  OR coalesce(odometer_km > 8000, FALSE)) AS healthy
      FROM bikes_valid WHERE dq_status = 'VALID')
