-- Role names per user joined with '; ' in membership order, and their count.
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
                 FROM directory_users WHERE id IS NOT NULL) WHERE rn = 1),
r AS (
  SELECT user_id, string_agg(displayName, '; ' ORDER BY pos) AS names, count(*) AS n
  FROM role_memberships
  WHERE member_type = 'directoryRole' AND id IS NOT NULL AND displayName IS NOT NULL
  GROUP BY user_id)
SELECT u.id, coalesce(r.names, '') AS assigned_roles, coalesce(r.n, 0) AS role_count
FROM u LEFT JOIN r ON r.user_id = u.id
