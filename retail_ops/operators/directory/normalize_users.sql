-- One row per directory user id (smallest pos) with defaults applied.
SELECT pos, id, coalesce(userPrincipalName, '') AS userPrincipalName, coalesce(displayName, '') AS displayName,
       department, jobTitle, coalesce(accountEnabled, false) AS accountEnabled
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
      FROM directory_users WHERE id IS NOT NULL) WHERE rn = 1
