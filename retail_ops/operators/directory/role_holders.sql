-- One row per role name and holding directory user.
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
                 FROM directory_users WHERE id IS NOT NULL) WHERE rn = 1)
SELECT DISTINCT m.displayName AS role_name, u.id AS user_id, u.pos AS user_pos
FROM role_memberships m JOIN u ON u.id = m.user_id
WHERE m.member_type = 'directoryRole' AND m.id IS NOT NULL AND m.displayName IS NOT NULL
