-- Trips, minutes ridden and kilometres per bike and day over VALID fact rows.
SELECT bike_id, start_time::DATE AS day, count(*) AS trips,
       round(sum(CASE WHEN duration_sec > 0 THEN duration_sec END)::DECIMAL(38, 6) / 60, 2)::DOUBLE AS ride_minutes,
       round(sum(CASE WHEN distance_km >= 0 THEN distance_km::DECIMAL(38, 6) END), 3)::DOUBLE AS distance_km
FROM rentals_final WHERE dq_status = 'VALID' AND start_time IS NOT NULL GROUP BY 1, 2
