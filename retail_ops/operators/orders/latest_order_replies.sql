-- Current reply per (source, key): latest fetch, then smallest status, then smallest body.
WITH r AS (
  SELECT 'order' AS source, tenant AS k1, order_id AS k2, fetched_at, http_status, body FROM order_responses
  UNION ALL
  SELECT 'payment', company_code, order_id, fetched_at, http_status, body FROM payment_responses)
SELECT source, k1, k2, fetched_at, http_status, body FROM (
  SELECT *, row_number() OVER (PARTITION BY source, k1, k2
                               ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn FROM r)
WHERE rn = 1
