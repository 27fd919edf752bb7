-- The first ten list entries with label and role count (role count only for existing users).
WITH e AS (
  SELECT pos, regexp_replace(user_ref, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entry FROM user_requests),
entries AS (SELECT * FROM e WHERE length(entry) > 0 AND NOT starts_with(entry, '#')),
m AS (
  SELECT en.pos, arg_min(u.id, u.pos) AS user_id
  FROM entries en JOIN directory_users u
    ON u.id IS NOT NULL AND (u.id = en.entry OR lower(u.userPrincipalName) = lower(en.entry))
  GROUP BY en.pos),
err AS (
  SELECT user_ref,
         bool_or(stage = 'user' AND (http_status = 404 OR coalesce(contains(message, 'does not exist'), false)
                 OR coalesce(contains(message, 'ResourceNotFound'), false))) AS nf,
         bool_or(stage = 'user') AS any_user
  FROM directory_errors GROUP BY user_ref),
rc AS (
  SELECT user_id, count(*) AS n FROM role_memberships
  WHERE member_type = 'directoryRole' AND id IS NOT NULL AND displayName IS NOT NULL GROUP BY user_id),
s AS (
  SELECT en.pos, en.entry,
         CASE WHEN m.user_id IS NOT NULL THEN 'Existe'
              WHEN coalesce(err.nf, false) OR NOT coalesce(err.any_user, false) THEN 'No existe'
              ELSE 'Error' END AS label,
         CASE WHEN m.user_id IS NOT NULL THEN coalesce(rc.n, 0) END AS role_count
  FROM entries en LEFT JOIN m ON m.pos = en.pos LEFT JOIN err ON err.user_ref = en.entry
  LEFT JOIN rc ON rc.user_id = m.user_id)
SELECT * FROM s ORDER BY pos LIMIT 10
