-- Rentals dropped for a parent before the cut that pass now.
SELECT n.rental_id, n.user_id, n.bike_id, n.start_station_id FROM rentals_valid n
WHERE n.rental_id IN (SELECT rental_id FROM rentals_latest_before_cut WHERE rental_id IS NOT NULL)
  AND n.rental_id NOT IN (SELECT rental_id FROM rentals_valid_before_cut WHERE rental_id IS NOT NULL)
