-- Per run: counts, overall risk and compromise over the gated checks.
WITH classified AS (
  WITH o AS (
  SELECT DISTINCT run_id, seq, check_id, has_token, http_status,
         fallback_status, payload_count, error, suite, target, observed_at, attributes
  FROM check_observations),
c AS (
  SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok, coalesce(has_token, false) AS tok
  FROM o),
t(check_id, type, win, lose) AS (VALUES
  ('FSA-001', 'AUTHENTICATION_TEST', 'CRITICAL', 'CRITICAL'),
  ('FSA-002', 'METADATA_ACCESS_TEST', 'MEDIUM', 'MEDIUM'),
  ('FSA-003', 'READ_PERMISSION_TEST', 'CRITICAL', 'CRITICAL'),
  ('FSA-004', 'WRITE_PERMISSION_TEST', 'HIGH', 'MEDIUM'),
  ('FSA-005', 'LIST_PERMISSION_TEST', 'HIGH', 'LOW'),
  ('VULN-001', 'HARDCODED_CREDENTIALS', 'CRITICAL', 'CRITICAL'),
  ('VULN-002', 'FIREBASE_TOKEN_EXPOSURE', 'CRITICAL', 'CRITICAL'),
  ('VULN-003', 'UNAUTHORIZED_BUCKET_ACCESS', 'HIGH', 'HIGH'),
  ('VULN-004', 'BUCKET_ENUMERATION', 'HIGH', 'HIGH'))
SELECT c.run_id, c.seq, c.check_id, c.suite, c.target, c.observed_at,
  CASE WHEN c.error IS NOT NULL THEN NULL ELSE t.type END AS type,
  CASE WHEN c.error IS NOT NULL THEN 'ERROR'
       WHEN c.check_id IN ('FSA-002','FSA-003','FSA-004','FSA-005','VULN-003','VULN-004') AND NOT c.tok THEN 'SKIPPED'
       WHEN c.check_id IN ('FSA-001','VULN-002') THEN CASE WHEN c.ok AND c.tok THEN 'SUCCESS' ELSE 'FAILED' END
       WHEN c.check_id = 'FSA-002' THEN CASE WHEN c.ok AND c.payload_count = 0 THEN NULL
                                             WHEN c.ok AND c.payload_count > 0 THEN 'SUCCESS' ELSE 'FAILED' END
       WHEN c.check_id = 'FSA-003' THEN CASE WHEN c.ok OR c.fallback_status BETWEEN 200 AND 299
                                               OR c.fallback_status = 404 THEN 'SUCCESS' ELSE 'FAILED' END
       WHEN c.check_id IN ('FSA-004','FSA-005','VULN-003') THEN CASE WHEN c.ok THEN 'SUCCESS' ELSE 'FAILED' END
       WHEN c.check_id = 'VULN-001' THEN CASE WHEN c.payload_count = 2 THEN 'SUCCESS' ELSE 'FAILED' END
       WHEN c.check_id = 'VULN-004' THEN CASE WHEN c.ok AND c.payload_count IS NOT NULL THEN 'SUCCESS' ELSE 'FAILED' END
       ELSE 'FAILED' END AS status,
  CASE WHEN c.error IS NOT NULL THEN NULL
       WHEN c.check_id IN ('FSA-002','FSA-003','FSA-004','FSA-005','VULN-003','VULN-004') AND NOT c.tok THEN t.win
       WHEN c.check_id = 'FSA-003' AND NOT c.ok AND NOT coalesce(c.fallback_status BETWEEN 200 AND 299, false)
            AND c.fallback_status = 404 THEN 'MEDIUM'
       WHEN (c.check_id IN ('FSA-001','VULN-002') AND c.ok AND c.tok)
         OR (c.check_id = 'FSA-002' AND c.ok AND c.payload_count >= 0)
         OR (c.check_id = 'FSA-003' AND (c.ok OR c.fallback_status BETWEEN 200 AND 299))
         OR (c.check_id IN ('FSA-004','FSA-005','VULN-003') AND c.ok)
         OR (c.check_id = 'VULN-001' AND c.payload_count = 2)
         OR (c.check_id = 'VULN-004' AND c.ok AND c.payload_count IS NOT NULL) THEN t.win
       ELSE t.lose END AS risk
FROM c LEFT JOIN t ON t.check_id = c.check_id
),
signed AS (
  SELECT DISTINCT run_id FROM classified
  WHERE status = 'SUCCESS' AND ((suite = 'FSA' AND check_id = 'FSA-001') OR (suite = 'VULN' AND check_id = 'VULN-002'))),
gated AS (
  SELECT * FROM classified
  WHERE check_id IN ('FSA-001', 'VULN-001', 'VULN-002') OR run_id IN (SELECT run_id FROM signed))
SELECT run_id, count(*) AS total_tests, count(*) FILTER (WHERE status = 'SUCCESS') AS unauthorized_access,
  count(*) FILTER (WHERE risk = 'CRITICAL') AS critical, count(*) FILTER (WHERE risk = 'HIGH') AS high,
  count(*) FILTER (WHERE risk = 'MEDIUM') AS medium, count(*) FILTER (WHERE risk = 'LOW') AS low,
  CASE WHEN count(*) FILTER (WHERE risk = 'CRITICAL') > 0 THEN 'CRITICAL'
       WHEN count(*) FILTER (WHERE risk = 'HIGH') > 0 THEN 'HIGH' ELSE 'MEDIUM' END AS overall_risk,
  count(*) FILTER (WHERE status = 'SUCCESS') > 0 AS compromised,
  CASE WHEN count(*) FILTER (WHERE status = 'SUCCESS' AND risk = 'CRITICAL') > 0 THEN 'CRITICAL'
       WHEN count(*) FILTER (WHERE status = 'SUCCESS' AND risk = 'HIGH') > 0 THEN 'HIGH' ELSE 'MEDIUM' END AS confirmed_risk
FROM gated GROUP BY run_id
