-- Holders of each role, ranked by the user's pos.
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn FROM directory_users WHERE id IS NOT NULL)
  WHERE rn = 1),
held AS (
  SELECT DISTINCT m.displayName AS role_name, u.id AS user_id, u.pos, coalesce(u.displayName, '') AS displayName
  FROM role_memberships m JOIN u ON u.id = m.user_id
  WHERE m.member_type = 'directoryRole' AND m.id IS NOT NULL AND m.displayName IS NOT NULL)
SELECT role_name, row_number() OVER (PARTITION BY role_name ORDER BY pos, user_id) AS holder_rank, user_id, displayName
FROM held
