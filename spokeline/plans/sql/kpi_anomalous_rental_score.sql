-- KPI 1: share of validated rentals that are ultra-short or too fast.
SELECT count(*) FILTER (WHERE ultra_short_trip_flag = 1 OR unrealistic_speed_flag = 1) AS anomalies,
       count(*) AS total,
       CASE WHEN count(*) > 0 THEN floor((20000 * count(*) FILTER (WHERE ultra_short_trip_flag = 1 OR unrealistic_speed_flag = 1) + count(*)) / (2 * count(*)))::BIGINT / 100.0 END AS anomaly_percentage
FROM rentals_valid
