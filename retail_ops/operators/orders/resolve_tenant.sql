-- Company code per request line by lower-cased tenant name.
SELECT r.pos, lower(r.tenant) AS tenant_key, t.company_code
FROM order_requests r JOIN tenant_settings t ON t.tenant = lower(r.tenant)
