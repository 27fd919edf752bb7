-- Kept order request lines: id trimmed of characters up to U+0020, blanks dropped.
SELECT pos, tenant, order_id
FROM (SELECT pos, tenant,
             regexp_replace(order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS order_id
      FROM order_requests)
WHERE length(order_id) > 0
