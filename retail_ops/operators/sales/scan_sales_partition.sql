-- Every stored line of the busiest partition date, unchanged.
WITH d AS (
  SELECT partition_date FROM invoice_lines GROUP BY partition_date
  ORDER BY count(*) DESC, partition_date LIMIT 1)
SELECT l.* FROM invoice_lines l JOIN d ON l.partition_date = d.partition_date
