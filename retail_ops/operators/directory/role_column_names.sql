-- Matrix column name of each role name and how many role names share it.
WITH n AS (
  SELECT DISTINCT displayName AS role_name FROM role_memberships
  WHERE member_type = 'directoryRole' AND id IS NOT NULL AND displayName IS NOT NULL),
c AS (SELECT role_name, replace(replace(role_name, ' ', '_'), '.', '_') AS column_name FROM n)
SELECT role_name, column_name, count(*) OVER (PARTITION BY column_name) AS clashes FROM c
