-- KPI 1 per calendar month of trip start.
SELECT date_trunc('month', start_time)::DATE AS month,
       count(*) FILTER (WHERE ultra_short_trip_flag = 1 OR unrealistic_speed_flag = 1) AS anomalies,
       count(*) AS total,
       CASE WHEN (count(*)) > 0 THEN floor((20000 * (count(*) FILTER (WHERE ultra_short_trip_flag = 1 OR unrealistic_speed_flag = 1)) + (count(*))) / (2 * (count(*))))::BIGINT / 100.0 END AS anomaly_percentage
FROM rentals_valid WHERE start_time IS NOT NULL GROUP BY 1
