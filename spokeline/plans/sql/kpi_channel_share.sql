-- Each channel's percentage of validated rentals.
SELECT channel, count(*) AS rentals,
       floor((20000 * count(*) + (SELECT count(*) FROM rentals_valid)) / (2 * (SELECT count(*) FROM rentals_valid)))::BIGINT / 100.0 AS share_pct
FROM rentals_valid GROUP BY channel
