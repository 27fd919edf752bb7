-- Roles ranked by holders and departments ranked by users.
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
                 FROM directory_users WHERE id IS NOT NULL) WHERE rn = 1),
r AS (
  SELECT m.displayName AS name, count(DISTINCT u.id) AS n
  FROM role_memberships m JOIN u ON u.id = m.user_id
  WHERE m.member_type = 'directoryRole' AND m.id IS NOT NULL AND m.displayName IS NOT NULL
  GROUP BY m.displayName),
d AS (SELECT department AS name, count(*) AS n FROM u WHERE department IS NOT NULL AND department <> ''
      GROUP BY department),
k AS (SELECT 'role' AS kind, name, n FROM r UNION ALL SELECT 'department', name, n FROM d)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY n DESC, name) AS INTEGER) AS rank, name, n FROM k
