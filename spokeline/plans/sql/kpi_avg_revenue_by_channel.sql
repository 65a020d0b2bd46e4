-- KPI 5: count, mean and total revenue per channel over valid curated rentals.
SELECT channel, count(*) AS total_rentals,
       round(avg(price::DECIMAL(38, 6)), 2)::DOUBLE AS avg_rental_revenue,
       round(sum(price::DECIMAL(38, 6)), 2)::DOUBLE AS total_revenue
FROM rentals_final WHERE dq_status = 'VALID' GROUP BY channel
