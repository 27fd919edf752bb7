-- Distinct role names held by listed users that exist, with distinct holders among them.
WITH e AS (
  SELECT pos, regexp_replace(user_ref, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entry FROM user_requests),
entries AS (SELECT * FROM e WHERE length(entry) > 0 AND NOT starts_with(entry, '#')),
m AS (
  SELECT en.pos, arg_min(u.id, u.pos) AS user_id
  FROM entries en JOIN directory_users u
    ON u.id IS NOT NULL AND (u.id = en.entry OR lower(u.userPrincipalName) = lower(en.entry))
  GROUP BY en.pos)
SELECT r.displayName AS role_name, count(DISTINCT m.user_id) AS holders_listed
FROM m JOIN role_memberships r ON r.user_id = m.user_id
WHERE r.member_type = 'directoryRole' AND r.id IS NOT NULL AND r.displayName IS NOT NULL
GROUP BY r.displayName
