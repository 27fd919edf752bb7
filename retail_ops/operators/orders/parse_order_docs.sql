-- Current order reply per (tenant, order_id) and its typed document fields.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM order_responses)
  WHERE rn = 1),
d AS (
  SELECT tenant, order_id, fetched_at, http_status,
         coalesce(http_status BETWEEN 200 AND 299 AND json_type(jb) = 'OBJECT', false) AS usable,
         CASE WHEN http_status BETWEEN 200 AND 299 AND json_type(jb) = 'OBJECT' THEN jb END AS doc
  FROM o)
SELECT tenant, order_id, fetched_at, http_status, usable,
  json_extract_string(doc, '$.status') AS status,
  json_extract_string(doc, '$.statusDescription') AS statusDescription,
  CASE lower(json_extract_string(doc, '$.isCompleted')) WHEN 'true' THEN true WHEN 'false' THEN false END AS isCompleted,
  json_extract_string(doc, '$.creationDate') AS creationDate,
  json_extract_string(doc, '$.hostname') AS hostname,
  json_extract_string(doc, '$.cancellationData.CancellationDate') AS cancellation_date,
  CASE WHEN json_type(doc, '$.paymentData.transactions') = 'ARRAY'
       THEN CAST(json_array_length(doc, '$.paymentData.transactions') AS INTEGER) END AS n_transactions
FROM d
