-- Per tenant: total, succeeded and failed lines with truncated percentages.
WITH lines AS (
  SELECT lower(r.tenant) AS tenant,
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
e AS (
  SELECT k.tenant,
    (o.http_status BETWEEN 200 AND 299 AND coalesce(json_type(o.jb) = 'OBJECT', false)) AS ousable,
    coalesce(json_type(o.jb, '$.paymentData.transactions') = 'ARRAY'
      AND json_array_length(o.jb, '$.paymentData.transactions') > 0
      AND json_type(o.jb, '$.paymentData.transactions[0]') = 'NULL', false)
    OR coalesce(json_type(o.jb, '$.paymentData.transactions[0].payments') = 'ARRAY'
      AND json_array_length(o.jb, '$.paymentData.transactions[0].payments') > 0
      AND json_type(o.jb, '$.paymentData.transactions[0].payments[0]') = 'NULL', false) AS null_el,
    coalesce(lower(json_extract_string(o.jb, '$.paymentData.transactions[0].payments[0].paymentSystemName'))
      IN ('safetypay', 'lotérica'), false) AS skip,
    coalesce(p.http_status BETWEEN 200 AND 299 AND coalesce(json_type(p.jb) = 'OBJECT', false), false) AS pusable
  FROM kept k
  LEFT JOIN o ON o.tenant = k.tenant AND o.order_id = k.oid
  LEFT JOIN p ON p.company_code = k.company_code AND p.order_id = k.oid),
s AS (
  SELECT tenant, count(*) AS total,
         count(*) FILTER (WHERE coalesce(ousable, false) AND NOT null_el AND (skip OR pusable)) AS succeeded
  FROM e GROUP BY tenant)
SELECT t.tenant, coalesce(s.total, 0)::BIGINT AS total, coalesce(s.succeeded, 0)::BIGINT AS succeeded,
       (coalesce(s.total, 0) - coalesce(s.succeeded, 0))::BIGINT AS failed,
       CASE WHEN coalesce(s.total, 0) = 0 THEN 0 ELSE s.succeeded * 100 // s.total END::BIGINT AS success_pct,
       CASE WHEN coalesce(s.total, 0) = 0 THEN 0 ELSE (s.total - s.succeeded) * 100 // s.total END::BIGINT AS failure_pct
FROM tenant_settings t LEFT JOIN s ON s.tenant = t.tenant
