-- Role catalogue: name and description of the first row of each role id.
SELECT id, displayName, description FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn FROM role_memberships
  WHERE member_type = 'directoryRole' AND id IS NOT NULL) WHERE rn = 1
