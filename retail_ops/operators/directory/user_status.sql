-- Status and label of each list entry.
WITH e AS (
  SELECT pos, regexp_replace(user_ref, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entry FROM user_requests),
entries AS (SELECT * FROM e WHERE length(entry) > 0 AND NOT starts_with(entry, '#')),
m AS (
  SELECT en.pos, min(u.pos) AS user_pos
  FROM entries en JOIN directory_users u
    ON u.id IS NOT NULL AND (u.id = en.entry OR lower(u.userPrincipalName) = lower(en.entry))
  GROUP BY en.pos),
err AS (
  SELECT user_ref,
         bool_or(stage = 'user' AND (http_status = 404 OR coalesce(contains(message, 'does not exist'), false)
                 OR coalesce(contains(message, 'ResourceNotFound'), false))) AS nf,
         bool_or(stage = 'user') AS any_user
  FROM directory_errors GROUP BY user_ref),
s AS (
  SELECT en.pos, en.entry,
         CASE WHEN m.user_pos IS NOT NULL THEN 'EXISTS'
              WHEN coalesce(err.nf, false) THEN 'NOT_FOUND'
              WHEN coalesce(err.any_user, false) THEN 'ERROR'
              ELSE 'NOT_FOUND' END AS status
  FROM entries en LEFT JOIN m ON m.pos = en.pos LEFT JOIN err ON err.user_ref = en.entry)
SELECT pos, entry, status,
       CASE status WHEN 'EXISTS' THEN 'Existe' WHEN 'NOT_FOUND' THEN 'No existe' ELSE 'Error' END AS label
FROM s
