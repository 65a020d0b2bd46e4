-- Each bike's last finished valid trip and where it ended.
SELECT bike_id, rental_id, end_station_id, end_time FROM (
  SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY end_time DESC, rental_id DESC) AS rn
  FROM rentals_final WHERE dq_status = 'VALID' AND end_time IS NOT NULL AND end_time <= TIMESTAMP '2027-01-10 00:00:00')
WHERE rn = 1
