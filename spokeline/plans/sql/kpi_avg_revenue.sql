-- KPI 2: rentals and average price per channel over validated rentals.
SELECT channel, count(*) AS total_rentals,
       round(avg(price::DECIMAL(38, 6)), 2)::DOUBLE AS avg_revenue
FROM rentals_valid GROUP BY channel
