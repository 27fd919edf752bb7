-- Text before the first '/' of each object name.
SELECT pos, name, CASE WHEN strpos(name, '/') > 0 THEN split_part(name, '/', 1) END AS folder
FROM bucket_objects
