-- Users of each stored scan with their roles, from usable replies.
WITH usable AS (
  SELECT pos, scan_date, resource, user_id, CASE WHEN json_valid(body) THEN body END AS doc
  FROM directory_replies WHERE http_status BETWEEN 200 AND 299),
pages AS (SELECT *, CAST(json_extract(doc, '$.value') AS JSON[]) AS items FROM usable
          WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.value') = 'ARRAY'),
seen AS (
  SELECT scan_date, pos, unnest(items) AS u, generate_subscripts(items, 1) AS place FROM pages WHERE resource = 'users'),
users AS (
  SELECT * FROM (SELECT *, json_extract_string(u, '$.id') AS id,
                   row_number() OVER (PARTITION BY scan_date, json_extract_string(u, '$.id') ORDER BY pos, place) AS rn
                 FROM seen WHERE json_extract_string(u, '$.id') IS NOT NULL) WHERE rn = 1),
listings AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scan_date, user_id ORDER BY pos DESC) AS rn
                 FROM pages WHERE resource = 'memberOf') WHERE rn = 1)
SELECT users.scan_date, id, coalesce(json_extract_string(u, '$.userPrincipalName'), '') AS userPrincipalName,
  coalesce(json_extract_string(u, '$.displayName'), '') AS displayName,
  json_extract_string(u, '$.department') AS department, json_extract_string(u, '$.jobTitle') AS jobTitle,
  coalesce(json_extract_string(u, '$.accountEnabled') = 'true', false) AS accountEnabled,
  coalesce([{'roleId': json_extract_string(m, '$.id'), 'roleName': json_extract_string(m, '$.displayName')} FOR m IN items
            IF json_extract_string(m, '$."@odata.type"') = '#microsoft.graph.directoryRole'
               AND json_extract_string(m, '$.id') IS NOT NULL AND json_extract_string(m, '$.displayName') IS NOT NULL], []) AS roles,
  listings.user_id IS NOT NULL AS roles_complete
FROM users LEFT JOIN listings ON listings.scan_date = users.scan_date AND listings.user_id = users.id
