-- First payment of the first transaction of each usable current order document.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM order_responses)
  WHERE rn = 1 AND http_status BETWEEN 200 AND 299 AND json_type(jb) = 'OBJECT')
SELECT tenant, order_id,
  json_extract_string(jb, '$.paymentData.transactions[0].payments[0].id') AS vtexPaymentId,
  json_extract_string(jb, '$.paymentData.transactions[0].payments[0].paymentSystem') AS paymentSystem,
  json_extract_string(jb, '$.paymentData.transactions[0].payments[0].paymentSystemName') AS paymentSystemName,
  coalesce(json_type(jb, '$.paymentData.transactions') = 'ARRAY'
    AND json_array_length(jb, '$.paymentData.transactions') > 0
    AND json_type(jb, '$.paymentData.transactions[0]') = 'NULL', false)
  OR coalesce(json_type(jb, '$.paymentData.transactions[0].payments') = 'ARRAY'
    AND json_array_length(jb, '$.paymentData.transactions[0].payments') > 0
    AND json_type(jb, '$.paymentData.transactions[0].payments[0]') = 'NULL', false) AS null_element
FROM o
