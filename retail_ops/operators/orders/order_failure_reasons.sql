-- Failed request lines per tenant and reason, with the distinct ids they cover.
WITH lines AS (
  SELECT r.pos, lower(r.tenant) AS tenant,
         regexp_replace(r.order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS oid, t.company_code
  FROM order_requests r JOIN tenant_settings t ON t.tenant = lower(r.tenant)),
kept AS (SELECT * FROM lines WHERE length(oid) > 0),
o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM order_responses)
  WHERE rn = 1),
p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_code, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM payment_responses)
  WHERE rn = 1),
j AS (
  SELECT k.*, o.http_status AS ost, o.jb AS obody,
         (o.http_status BETWEEN 200 AND 299 AND coalesce(json_type(o.jb) = 'OBJECT', false)) AS ousable
  FROM kept k LEFT JOIN o ON o.tenant = k.tenant AND o.order_id = k.oid),
d AS (
  SELECT j.*,
    json_type(obody, '$.paymentData.transactions') = 'ARRAY'
      AND json_array_length(obody, '$.paymentData.transactions') > 0
      AND json_type(obody, '$.paymentData.transactions[0]') = 'NULL' AS tx_null,
    json_type(obody, '$.paymentData.transactions[0].payments') = 'ARRAY'
      AND json_array_length(obody, '$.paymentData.transactions[0].payments') > 0
      AND json_type(obody, '$.paymentData.transactions[0].payments[0]') = 'NULL' AS pay_null,
    lower(json_extract_string(obody, '$.paymentData.transactions[0].payments[0].paymentSystemName'))
      IN ('safetypay', 'lotérica') AS skip
  FROM j),
e AS (
  SELECT d.*, p.http_status AS pst,
         (p.http_status BETWEEN 200 AND 299 AND coalesce(json_type(p.jb) = 'OBJECT', false)) AS pusable
  FROM d LEFT JOIN p ON p.company_code = d.company_code AND p.order_id = d.oid),
r AS (
  SELECT tenant, oid,
    CASE WHEN ost IS NULL THEN 'order_not_fetched'
         WHEN NOT (ost BETWEEN 200 AND 299) THEN 'order_http'
         WHEN NOT coalesce(ousable, false) THEN 'order_unparseable'
         WHEN coalesce(tx_null, false) OR coalesce(pay_null, false) THEN 'unexpected'
         WHEN coalesce(skip, false) THEN NULL
         WHEN pst IS NULL THEN 'payment_missing'
         WHEN NOT (pst BETWEEN 200 AND 299) THEN 'payment_http'
         WHEN NOT coalesce(pusable, false) THEN 'payment_unparseable'
    END AS reason
  FROM e)
SELECT tenant, reason, count(*) AS lines, count(DISTINCT oid) AS orders
FROM r WHERE reason IS NOT NULL GROUP BY tenant, reason
