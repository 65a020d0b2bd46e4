-- Validated stations visible to OPS_ZONE_A through city-zone grants.
SELECT * FROM stations_valid s WHERE EXISTS (SELECT 1 FROM role_grants g WHERE g.role = 'OPS_ZONE_A' AND g.scope = 'city_zone'
  AND (g.value = s.city_zone OR g.value = '*'))
