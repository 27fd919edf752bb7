-- The stored role catalogue against the roles held.
WITH held AS (
  SELECT id AS role_id, displayName AS role_name, user_id FROM role_memberships
  WHERE member_type = 'directoryRole' AND id IS NOT NULL AND displayName IS NOT NULL),
ids AS (SELECT id FROM role_catalogue WHERE id IS NOT NULL UNION SELECT role_id FROM held),
known AS (SELECT id, min(displayName) AS name FROM role_catalogue GROUP BY id)
SELECT ids.id AS role_id, known.name AS catalogue_name,
  (SELECT count(DISTINCT user_id) FROM held WHERE role_id = ids.id) AS holders,
  CASE WHEN known.id IS NULL THEN 'uncatalogued'
       WHEN ids.id NOT IN (SELECT role_id FROM held) THEN 'unused'
       WHEN EXISTS (SELECT 1 FROM held WHERE role_id = ids.id AND role_name IS DISTINCT FROM known.name) THEN 'renamed'
       ELSE 'ok' END AS finding
FROM ids LEFT JOIN known ON known.id = ids.id
