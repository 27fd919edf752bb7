-- Directory-role memberships only.
SELECT user_id, pos, id, displayName, description FROM role_memberships WHERE member_type = 'directoryRole'
