-- One row per kept request line: order document, payment status, local dates, outcome.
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
  FROM c),
raws AS (
  SELECT json_extract_string(doc, '$.creationDate') AS raw FROM e
  UNION SELECT json_extract_string(doc, '$.cancellationData.CancellationDate') FROM e
  UNION SELECT json_extract_string(doc, '$.cancellationRequests[0].cancellationRequestDate') FROM e
  UNION SELECT json_extract_string(pdoc, '$.paymentDate') FROM e),
parts AS (
  SELECT raw,
    regexp_extract(raw, '^(\d{4}-\d{2}-\d{2})T([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{0,9}))?)?(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))$',
                   ['d', 'h', 'mi', 's', 'f', 'z']) AS zp,
    regexp_extract(raw, '^(\d{4}-\d{2}-\d{2})T([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{0,9}))?)?$',
                   ['d', 'h', 'mi', 's', 'f']) AS lp,
    raw IS NULL OR regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' AS blank,
    contains(raw, 'T') AND (contains(raw, 'Z') OR contains(raw, '+') OR regexp_matches(raw, '[-+]\d{2}:\d{2}$')) AS looks_zoned
  FROM raws WHERE raw IS NOT NULL),
walls AS (
  SELECT raw, blank, looks_zoned,
    CASE WHEN zp.d <> '' THEN try_cast(zp.d || ' ' || zp.h || ':' || zp.mi || ':' || coalesce(nullif(zp.s, ''), '00')
                                        || '.' || rpad(left(zp.f, 6), 6, '0') AS TIMESTAMP) END AS zwall,
    CASE WHEN zp.z = 'Z' OR zp.z = '' THEN 0
         ELSE (CASE WHEN left(zp.z, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(zp.z, 2, 2) AS INTEGER) * 60 + CAST(substr(zp.z, 5, 2) AS INTEGER)) END AS off_min,
    CASE WHEN lp.d <> '' THEN try_cast(lp.d || ' ' || lp.h || ':' || lp.mi || ':' || coalesce(nullif(lp.s, ''), '00')
                                        || '.' || rpad(left(lp.f, 6), 6, '0') AS TIMESTAMP) END AS lwall
  FROM parts),
conv AS (
  SELECT raw,
    CASE WHEN blank THEN NULL
         WHEN zwall IS NOT NULL THEN strftime(timezone('America/Lima',
              CAST(zwall - to_minutes(off_min) AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M:%S.%g')
         ELSE raw END AS lima,
    CASE WHEN blank THEN NULL
         WHEN looks_zoned AND zwall IS NOT NULL THEN strftime(zwall, '%Y-%m-%d %H:%M:%S.%g')
         WHEN NOT looks_zoned AND lwall IS NOT NULL THEN strftime(lwall, '%Y-%m-%d %H:%M:%S.%g')
         ELSE raw END AS wall
  FROM walls)
SELECT e.pos,
  CASE WHEN outcome >= 3 THEN json_extract_string(doc, '$.hostname') END AS hostname,
  e.oid AS orderId,
  CASE WHEN outcome >= 3 THEN c1.lima END AS creationDate,
  CASE WHEN outcome >= 3 THEN c2.lima END AS CancellationDate,
  CASE WHEN outcome >= 3 THEN c3.lima END AS cancellationRequestDate,
  CASE WHEN outcome >= 3 THEN json_extract_string(doc, '$.paymentData.transactions[0].payments[0].id') END AS vtexPaymentId,
  CASE WHEN outcome >= 3 THEN json_extract_string(doc, '$.paymentData.transactions[0].payments[0].paymentSystem') END AS paymentSystem,
  CASE WHEN outcome >= 3 THEN psn END AS paymentSystemName,
  CASE WHEN outcome >= 3 THEN json_extract_string(doc, '$.status') END AS orderStatus,
  CASE WHEN outcome >= 3 THEN json_extract_string(doc, '$.statusDescription') END AS orderStatusDescription,
  CASE WHEN outcome >= 3 THEN CASE lower(json_extract_string(doc, '$.isCompleted'))
                                WHEN 'true' THEN true WHEN 'false' THEN false END END AS orderIsCompleted,
  CASE WHEN outcome = 5 THEN c4.wall END AS paymentDate,
  CASE WHEN outcome = 5 THEN json_extract_string(pdoc, '$.status') END AS paymentStatus,
  CASE WHEN outcome = 5 THEN json_extract_string(pdoc, '$.paymentMethod') END AS paymentMethod,
  CASE WHEN outcome = 5 THEN json_extract_string(pdoc, '$.cardIssuer') END AS cardIssuer,
  CASE WHEN outcome = 5 THEN json_extract_string(pdoc, '$.cardBrand') END AS cardBrand,
  CASE WHEN outcome = 5 THEN json_extract_string(pdoc, '$.purchaseType') END AS purchaseType,
  CASE WHEN outcome = 5 THEN json_extract_string(pdoc, '$.trxType') END AS trxType,
  CASE WHEN outcome = 5 THEN json_extract_string(pdoc, '$.trxStatus') END AS trxStatus,
  CASE WHEN outcome = 5 THEN json_extract_string(pdoc, '$.trxResponse') END AS trxResponse,
  CASE WHEN outcome = 5 THEN json_extract_string(pdoc, '$.message') END AS message,
  success, errorMessage
FROM e
LEFT JOIN conv c1 ON c1.raw = json_extract_string(doc, '$.creationDate')
LEFT JOIN conv c2 ON c2.raw = json_extract_string(doc, '$.cancellationData.CancellationDate')
LEFT JOIN conv c3 ON c3.raw = json_extract_string(doc, '$.cancellationRequests[0].cancellationRequestDate')
LEFT JOIN conv c4 ON c4.raw = json_extract_string(pdoc, '$.paymentDate')
