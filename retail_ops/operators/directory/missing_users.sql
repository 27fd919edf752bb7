-- List entries that are not found (lookup errors left out).
WITH e AS (
  SELECT pos, regexp_replace(user_ref, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entry FROM user_requests),
entries AS (SELECT * FROM e WHERE length(entry) > 0 AND NOT starts_with(entry, '#')),
m AS (
  SELECT DISTINCT en.pos FROM entries en JOIN directory_users u
    ON u.id IS NOT NULL AND (u.id = en.entry OR lower(u.userPrincipalName) = lower(en.entry))),
err AS (
  SELECT user_ref,
         bool_or(stage = 'user' AND (http_status = 404 OR coalesce(contains(message, 'does not exist'), false)
                 OR coalesce(contains(message, 'ResourceNotFound'), false))) AS nf,
         bool_or(stage = 'user') AS any_user
  FROM directory_errors GROUP BY user_ref)
SELECT en.pos, en.entry
FROM entries en LEFT JOIN err ON err.user_ref = en.entry
WHERE en.pos NOT IN (SELECT pos FROM m) AND (coalesce(err.nf, false) OR NOT coalesce(err.any_user, false))
