-- Outcome case, success flag and error message per kept request line.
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
od AS (
  SELECT k.pos, k.oid, k.tenant, k.company_code, o.http_status AS ost,
         coalesce(o.http_status BETWEEN 200 AND 299 AND json_type(o.jb) = 'OBJECT', false) AS ousable,
         CASE WHEN o.http_status BETWEEN 200 AND 299 AND json_type(o.jb) = 'OBJECT' THEN o.jb END AS doc
  FROM kept k LEFT JOIN o ON o.tenant = k.tenant AND o.order_id = k.oid),
ox AS (
  SELECT od.*,
    coalesce(json_type(doc, '$.paymentData.transactions') = 'ARRAY'
      AND json_array_length(doc, '$.paymentData.transactions') > 0
      AND json_type(doc, '$.paymentData.transactions[0]') = 'NULL', false)
    OR coalesce(json_type(doc, '$.paymentData.transactions[0].payments') = 'ARRAY'
      AND json_array_length(doc, '$.paymentData.transactions[0].payments') > 0
      AND json_type(doc, '$.paymentData.transactions[0].payments[0]') = 'NULL', false) AS null_el,
    json_extract_string(doc, '$.paymentData.transactions[0].payments[0].paymentSystemName') AS psn
  FROM od),
j AS (
  SELECT ox.*, p.http_status AS pst,
         coalesce(p.http_status BETWEEN 200 AND 299 AND json_type(p.jb) = 'OBJECT', false) AS pusable,
         CASE WHEN p.http_status BETWEEN 200 AND 299 AND json_type(p.jb) = 'OBJECT' THEN p.jb END AS pdoc
  FROM ox LEFT JOIN p ON p.company_code = ox.company_code AND p.order_id = ox.oid
                     AND ox.ousable AND NOT ox.null_el
                     AND NOT coalesce(lower(ox.psn) IN ('safetypay', 'lotérica'), false)),
c AS (
  SELECT j.*,
    CASE WHEN NOT ousable THEN 1 WHEN null_el THEN 2
         WHEN coalesce(lower(psn) IN ('safetypay', 'lotérica'), false) THEN 3
         WHEN NOT pusable THEN 4 ELSE 5 END AS outcome
  FROM j),
e AS (
  SELECT c.*, outcome IN (3, 5) AS success,
    CASE outcome
      WHEN 1 THEN 'Error VTEX API: ' || CASE WHEN ost IS NULL THEN 'no stored reply'
                                            WHEN NOT (ost BETWEEN 200 AND 299) THEN 'HTTP status ' || ost
                                            ELSE 'reply body is not a JSON object' END
      WHEN 2 THEN 'Error inesperado: null element in paymentData.transactions'
      WHEN 4 THEN 'Error Payment API: ' || CASE WHEN pst IS NULL THEN 'no stored reply'
                                              WHEN NOT (pst BETWEEN 200 AND 299) THEN 'HTTP status ' || pst
                                              ELSE 'reply body is not a JSON object' END
    END AS errorMessage
  FROM c)
SELECT pos, oid AS orderId, CAST(outcome AS INTEGER) AS outcome, success, errorMessage FROM e
