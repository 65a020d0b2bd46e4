-- Rentals of electric bikes whose battery reads zero.
SELECT r.rental_id, r.bike_id, 'MED' AS severity FROM rentals_valid r
JOIN bikes_valid b ON b.bike_id = r.bike_id WHERE b.bike_type = 'EBIKE' AND b.battery_level = 0
