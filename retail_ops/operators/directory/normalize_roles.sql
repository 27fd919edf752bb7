-- Directory-role assignments having an id and a name, as five-field records.
SELECT user_id, pos, id AS roleId, displayName AS roleName, coalesce(description, '') AS roleDescription,
       'Direct' AS assignmentType, CAST(NULL AS VARCHAR) AS assignedThrough
FROM role_memberships
WHERE member_type = 'directoryRole' AND id IS NOT NULL AND displayName IS NOT NULL
