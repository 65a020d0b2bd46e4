-- KPI 3: riders active in the last 30 days over valid registered riders.
SELECT a.active_count, t.total_count,
       CASE WHEN t.total_count > 0 THEN floor((20000 * (a.active_count) + (t.total_count)) / (2 * (t.total_count)))::BIGINT / 100.0 END AS active_rider_engagement_ratio
FROM (SELECT count(DISTINCT user_id) AS active_count FROM rentals_final
      WHERE start_time >= TIMESTAMP '2026-12-11 00:00:00') a,
     (SELECT count(DISTINCT user_id) AS total_count FROM users_valid WHERE dq_status = 'VALID') t
