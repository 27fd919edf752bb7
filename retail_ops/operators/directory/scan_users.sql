-- Every directory user row as stored.
SELECT pos, id, userPrincipalName, displayName, department, jobTitle, accountEnabled, mail FROM directory_users
