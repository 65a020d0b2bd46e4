-- Rentals, riders and revenue per corporate account.
SELECT u.corporate_id, count(DISTINCT f.user_id) AS riders, count(*) AS rentals,
       round(sum(f.price::DECIMAL(38, 6)), 2)::DOUBLE AS revenue
FROM rentals_final f JOIN users_valid u ON u.user_id = f.user_id
WHERE f.dq_status = 'VALID' AND u.corporate_id IS NOT NULL GROUP BY u.corporate_id
