-- Each list entry resolved by exact id or case-insensitive principal name; smallest pos wins.
WITH e AS (
  SELECT pos, regexp_replace(user_ref, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entry FROM user_requests),
entries AS (SELECT * FROM e WHERE length(entry) > 0 AND NOT starts_with(entry, '#')),
hits AS (
  SELECT en.pos, u.pos AS user_pos, u.id AS user_id,
         CASE WHEN u.id = en.entry THEN 'id' ELSE 'principal' END AS matched_by,
         row_number() OVER (PARTITION BY en.pos ORDER BY u.pos, (u.id = en.entry) DESC) AS rn
  FROM entries en JOIN directory_users u
    ON u.id IS NOT NULL AND (u.id = en.entry OR lower(u.userPrincipalName) = lower(en.entry)))
SELECT en.pos, en.entry, h.user_id, h.user_pos, h.matched_by
FROM entries en LEFT JOIN hits h ON h.pos = en.pos AND h.rn = 1
