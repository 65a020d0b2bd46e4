-- Current-state bike dimension from valid bikes.
SELECT bike_id, bike_type, status, round(battery_level::DECIMAL(38, 12), 0)::BIGINT AS battery_level, status = 'ACTIVE' AS is_active
FROM bikes_valid WHERE dq_status = 'VALID'
