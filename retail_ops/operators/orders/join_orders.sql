-- Each kept request line: whether its order was fetched and whether the current reply is usable.
WITH kept AS (
  SELECT * FROM (SELECT pos, lower(tenant) AS tenant,
                        regexp_replace(order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS oid
                 FROM order_requests) WHERE length(oid) > 0),
o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM order_responses)
  WHERE rn = 1)
SELECT k.pos, k.oid AS order_id, o.http_status IS NOT NULL AS fetched,
       coalesce(o.http_status BETWEEN 200 AND 299 AND json_type(o.jb) = 'OBJECT', false) AS found,
       o.http_status
FROM kept k LEFT JOIN o ON o.tenant = k.tenant AND o.order_id = k.oid
