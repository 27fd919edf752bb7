-- Per tenant, payment status and method: successful reconciled lines and distinct orders.
WITH lines AS (
  SELECT r.pos, lower(r.tenant) AS tenant,
         regexp_replace(r.order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS oid, t.company_code
  FROM order_requests r JOIN tenant_settings t ON t.tenant = lower(r.tenant)),
kept AS (SELECT * FROM lines WHERE length(oid) > 0),
o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM order_responses)
  WHERE rn = 1 AND http_status BETWEEN 200 AND 299 AND json_type(jb) = 'OBJECT'),
p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_code, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM payment_responses)
  WHERE rn = 1 AND http_status BETWEEN 200 AND 299 AND json_type(jb) = 'OBJECT'),
d AS (
  SELECT k.tenant, k.oid, o.jb AS doc,
    coalesce(json_type(o.jb, '$.paymentData.transactions') = 'ARRAY'
      AND json_array_length(o.jb, '$.paymentData.transactions') > 0
      AND json_type(o.jb, '$.paymentData.transactions[0]') = 'NULL', false)
    OR coalesce(json_type(o.jb, '$.paymentData.transactions[0].payments') = 'ARRAY'
      AND json_array_length(o.jb, '$.paymentData.transactions[0].payments') > 0
      AND json_type(o.jb, '$.paymentData.transactions[0].payments[0]') = 'NULL', false) AS null_el,
    json_extract_string(o.jb, '$.paymentData.transactions[0].payments[0].paymentSystemName') AS psn,
    p.jb AS pdoc
  FROM kept k JOIN o ON o.tenant = k.tenant AND o.order_id = k.oid
  LEFT JOIN p ON p.company_code = k.company_code AND p.order_id = k.oid),
s AS (
  SELECT tenant, oid,
    CASE WHEN coalesce(lower(psn) IN ('safetypay', 'lotérica'), false) THEN 'SKIPPED'
         ELSE json_extract_string(pdoc, '$.status') END AS payment_status,
    CASE WHEN coalesce(lower(psn) IN ('safetypay', 'lotérica'), false) THEN psn
         ELSE json_extract_string(pdoc, '$.paymentMethod') END AS payment_method
  FROM d
  WHERE NOT null_el AND (coalesce(lower(psn) IN ('safetypay', 'lotérica'), false) OR pdoc IS NOT NULL))
SELECT tenant, payment_status, payment_method, count(*) AS lines, count(DISTINCT oid) AS orders
FROM s GROUP BY ALL
