-- Orders of one brand against its sales lines.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, order_id
                 ORDER BY fetched_at DESC, http_status, body NULLS LAST) AS rn,
                 CASE WHEN json_valid(body) THEN body END AS jb FROM order_responses)
  WHERE rn = 1),
d AS (
  SELECT tenant, order_id, fetched_at, http_status,
         coalesce(http_status BETWEEN 200 AND 299 AND json_type(jb) = 'OBJECT', false) AS usable,
         CASE WHEN http_status BETWEEN 200 AND 299 AND json_type(jb) = 'OBJECT' THEN jb END AS doc
  FROM o),
docs AS (SELECT order_id, json_extract_string(doc, '$.status') AS order_status FROM d WHERE usable AND tenant = 'casaluna'),
sold AS (SELECT order_id, count(DISTINCT internal_code) AS sales, min(sale_date) AS first_sale_date
         FROM casaluna_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(docs.order_id, sold.order_id) AS order_id, order_status, coalesce(sales, 0) AS sales, first_sale_date,
  CASE WHEN docs.order_id IS NULL THEN 'sale_without_order'
       WHEN order_status = 'canceled' AND sales > 0 THEN 'canceled_but_sold'
       WHEN order_status = 'invoiced' AND coalesce(sales, 0) = 0 THEN 'invoiced_without_sale' ELSE 'ok' END AS finding
FROM docs FULL JOIN sold ON docs.order_id = sold.order_id
