-- First user of the account export stored with each FSA-002 observation.
WITH o AS (
  SELECT DISTINCT run_id, seq, check_id, has_token, http_status, fallback_status, payload_count, error,
         suite, target, observed_at, attributes, attributes['response'] AS resp
  FROM check_observations WHERE check_id = 'FSA-002'),
v AS (SELECT run_id, seq, CASE WHEN json_valid(resp) THEN resp END AS j FROM o),
u AS (
  SELECT run_id, seq, j FROM v
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.users') = 'ARRAY' AND json_array_length(j, '$.users') > 0)
SELECT run_id, seq,
  json_extract_string(j, '$.users[0].localId') AS localId,
  json_extract_string(j, '$.users[0].email') AS email,
  CASE lower(json_extract_string(j, '$.users[0].emailVerified')) WHEN 'true' THEN true WHEN 'false' THEN false END AS emailVerified,
  json_extract_string(j, '$.users[0].passwordUpdatedAt') AS passwordUpdatedAt,
  json_extract_string(j, '$.users[0].validSince') AS validSince,
  CASE lower(json_extract_string(j, '$.users[0].disabled')) WHEN 'true' THEN true WHEN 'false' THEN false END AS disabled,
  json_extract_string(j, '$.users[0].lastLoginAt') AS lastLoginAt,
  json_extract_string(j, '$.users[0].createdAt') AS createdAt
FROM u
