-- Per tenant: orders fetched, re-fetched, with changing status, with a reply stored twice.
WITH per_order AS (
  SELECT tenant, order_id, count(*) AS replies, count(DISTINCT http_status) AS statuses,
         count(DISTINCT (fetched_at, http_status, coalesce(body, ''))) AS distinct_replies
  FROM order_responses GROUP BY tenant, order_id)
SELECT tenant, count(*) AS orders, count(*) FILTER (WHERE replies > 1) AS refetched,
       count(*) FILTER (WHERE statuses > 1) AS status_changed,
       count(*) FILTER (WHERE distinct_replies < replies) AS stored_twice,
       CAST(sum(replies) AS BIGINT) AS replies
FROM per_order GROUP BY tenant
