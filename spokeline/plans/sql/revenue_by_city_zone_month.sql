-- Rentals and revenue per start-station city zone and month.
SELECT s.city_zone, date_trunc('month', f.start_time)::DATE AS month, count(*) AS rentals,
       round(sum(f.price::DECIMAL(38, 6)), 2)::DOUBLE AS revenue
FROM rentals_final f LEFT JOIN stations_valid s ON s.station_id = f.start_station_id
WHERE f.dq_status = 'VALID' AND f.start_time IS NOT NULL GROUP BY 1, 2
