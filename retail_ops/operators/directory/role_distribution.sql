-- Assignments per role name across directory users.
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
                 FROM directory_users WHERE id IS NOT NULL) WHERE rn = 1)
SELECT m.displayName AS role_name, count(*) AS assignments
FROM role_memberships m JOIN u ON u.id = m.user_id
WHERE m.member_type = 'directoryRole' AND m.id IS NOT NULL AND m.displayName IS NOT NULL
GROUP BY m.displayName
