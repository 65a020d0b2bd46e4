-- Flagged-trip rate per start station in the curated fact.
SELECT f.start_station_id, s.station_name, s.city_zone, count(*) AS rentals, count(*) FILTER (WHERE f.is_flagged) AS flagged,
       CASE WHEN (count(*)) > 0 THEN floor((20000 * (count(*) FILTER (WHERE f.is_flagged)) + (count(*))) / (2 * (count(*))))::BIGINT / 100.0 END AS flagged_pct
FROM rentals_final f LEFT JOIN stations_valid s ON s.station_id = f.start_station_id
GROUP BY f.start_station_id, s.station_name, s.city_zone
