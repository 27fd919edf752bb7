-- Users per exact department text, leaving out null and empty departments.
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
                 FROM directory_users WHERE id IS NOT NULL) WHERE rn = 1)
SELECT department, count(*) AS users FROM u
WHERE department IS NOT NULL AND department <> '' GROUP BY department
