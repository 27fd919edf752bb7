-- Current payment reply per (company_code, order_id) and its ten fields.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_code, order_id
                               ORDER BY fetched_at DESC, http_status ASC, body ASC NULLS LAST) AS rn,
         CASE WHEN json_valid(body) THEN body END AS jb
  FROM payment_responses),
cur AS (
  SELECT company_code, order_id, http_status, jb,
         (http_status BETWEEN 200 AND 299 AND coalesce(json_type(jb) = 'OBJECT', false)) AS usable, body
  FROM ranked WHERE rn = 1)
SELECT company_code, order_id, http_status, usable,
       CASE WHEN usable THEN json_extract_string(jb, '$.paymentDate') END AS paymentDate,
       CASE WHEN usable THEN json_extract_string(jb, '$.status') END AS status,
       CASE WHEN usable THEN json_extract_string(jb, '$.paymentMethod') END AS paymentMethod,
       CASE WHEN usable THEN json_extract_string(jb, '$.cardIssuer') END AS cardIssuer,
       CASE WHEN usable THEN json_extract_string(jb, '$.cardBrand') END AS cardBrand,
       CASE WHEN usable THEN json_extract_string(jb, '$.purchaseType') END AS purchaseType,
       CASE WHEN usable THEN json_extract_string(jb, '$.trxType') END AS trxType,
       CASE WHEN usable THEN json_extract_string(jb, '$.trxStatus') END AS trxStatus,
       CASE WHEN usable THEN json_extract_string(jb, '$.trxResponse') END AS trxResponse,
       CASE WHEN usable THEN json_extract_string(jb, '$.message') END AS message
FROM cur
