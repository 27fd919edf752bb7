-- Usable current orders flagged when their payment system needs no gateway lookup.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM order_responses)
  WHERE rn = 1 AND http_status BETWEEN 200 AND 299 AND json_type(jb) = 'OBJECT'),
n AS (
  SELECT tenant, order_id,
         json_extract_string(jb, '$.paymentData.transactions[0].payments[0].paymentSystemName') AS name
  FROM o)
SELECT tenant, order_id, CASE WHEN length(name) > 0 THEN name END AS payment_system_name,
       coalesce(lower(name) IN ('safetypay', 'lotérica'), false) AS skip
FROM n
