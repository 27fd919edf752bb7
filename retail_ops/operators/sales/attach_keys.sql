-- The busiest partition's lines with the key of each protected column.
WITH d AS (
  SELECT partition_date FROM invoice_lines GROUP BY partition_date
  ORDER BY count(*) DESC, partition_date LIMIT 1),
k AS (
  SELECT max(key) FILTER (WHERE code = 'C_ID') AS key_document, max(key) FILTER (WHERE code = 'C_NAME') AS key_name,
         max(key) FILTER (WHERE code = 'C_LAST_NAME') AS key_last_name, max(key) FILTER (WHERE code = 'C_EMAIL') AS key_email,
         max(key) FILTER (WHERE code = 'C_TELEPHONE') AS key_phone
  FROM cipher_keys)
SELECT l.internal_code, l.sku_code, k.key_document, k.key_name, k.key_last_name, k.key_email, k.key_phone
FROM invoice_lines l JOIN d ON l.partition_date = d.partition_date CROSS JOIN k
