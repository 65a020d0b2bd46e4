-- Validated riders visible to ANALYST_NORTH through region and city grants.
SELECT * FROM users_valid u WHERE EXISTS (SELECT 1 FROM role_grants g WHERE g.role = 'ANALYST_NORTH' AND g.value IS NOT NULL
  AND ((g.scope = 'region' AND (g.value = u.region OR g.value = '*')) OR (g.scope = 'city' AND (g.value = u.city OR g.value = '*'))))
