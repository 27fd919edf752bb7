-- Total, active and inactive directory users (one per non-null id, smallest pos).
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
                 FROM directory_users WHERE id IS NOT NULL) WHERE rn = 1)
SELECT count(*) AS total, count(*) FILTER (WHERE coalesce(accountEnabled, false)) AS active,
       count(*) FILTER (WHERE NOT coalesce(accountEnabled, false)) AS inactive
FROM u
