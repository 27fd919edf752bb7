-- Cancellation and first cancellation-request dates of usable current orders, in Lima time.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM order_responses)
  WHERE rn = 1 AND http_status BETWEEN 200 AND 299 AND json_type(jb) = 'OBJECT'),
e AS (SELECT tenant, order_id, jb AS doc, NULL AS pdoc FROM o),
raws AS (
  SELECT json_extract_string(doc, '$.cancellationData.CancellationDate') AS raw FROM e
  UNION SELECT json_extract_string(doc, '$.cancellationRequests[0].cancellationRequestDate') FROM e
),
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
SELECT e.tenant, e.order_id,
       json_extract_string(doc, '$.cancellationData.CancellationDate') AS cancellation_raw,
       json_extract_string(doc, '$.cancellationRequests[0].cancellationRequestDate') AS request_raw,
       CASE WHEN json_extract_string(doc, '$.cancellationData.CancellationDate') IS NOT NULL THEN c1.lima END AS CancellationDate,
       CASE WHEN json_extract_string(doc, '$.cancellationRequests[0].cancellationRequestDate') IS NOT NULL THEN c2.lima END AS cancellationRequestDate
FROM e
LEFT JOIN conv c1 ON c1.raw = json_extract_string(doc, '$.cancellationData.CancellationDate')
LEFT JOIN conv c2 ON c2.raw = json_extract_string(doc, '$.cancellationRequests[0].cancellationRequestDate')
