-- The busiest partition's lines in the 46-column upper-case layout, values unchanged.
WITH d AS (
  SELECT partition_date FROM invoice_lines GROUP BY partition_date
  ORDER BY count(*) DESC, partition_date LIMIT 1)
SELECT l.partition_date AS PARTITION_DATE,
       l.source AS SOURCE,
       l.internal_code AS INTERNAL_CODE,
       l.sell_tenant_id AS SELL_TENANT_ID,
       l.dispatch_tenant_id AS DISPATCH_TENANT_ID,
       l.order_id AS ORDER_ID,
       l.sale_note_number AS SALE_NOTE_NUMBER,
       l.invoice_number AS INVOICE_NUMBER,
       l.store_type AS STORE_TYPE,
       l.sale_date AS SALE_DATE,
       l.sale_store_code AS SALE_STORE_CODE,
       l.sale_store_name AS SALE_STORE_NAME,
       l.pos AS POS,
       l.sequence AS SEQUENCE,
       l.total_amount_order AS TOTAL_AMOUNT_ORDER,
       l.document_type AS DOCUMENT_TYPE,
       l.id_document_type AS ID_DOCUMENT_TYPE,
       l.ruc_company AS RUC_COMPANY,
       l.transaction_type AS TRANSACTION_TYPE,
       l.customer_document AS CUSTOMER_DOCUMENT,
       l.customer_document_type AS CUSTOMER_DOCUMENT_TYPE,
       l.customer_name AS CUSTOMER_NAME,
       l.customer_last_name AS CUSTOMER_LAST_NAME,
       l.customer_email AS CUSTOMER_EMAIL,
       l.customer_phone AS CUSTOMER_PHONE,
       l.sku_code AS SKU_CODE,
       l.product_name AS PRODUCT_NAME,
       l.quantity AS QUANTITY,
       l.measurement_unit AS MEASUREMENT_UNIT,
       l.origin_store_code AS ORIGIN_STORE_CODE,
       l.origin_store_name AS ORIGIN_STORE_NAME,
       l.origin_store_type AS ORIGIN_STORE_TYPE,
       l.price AS PRICE,
       l.brand AS BRAND,
       l.current_state AS CURRENT_STATE,
       l.current_state_description AS CURRENT_STATE_DESCRIPTION,
       l.delivery_date AS DELIVERY_DATE,
       l.delivery_mode AS DELIVERY_MODE,
       l.delivery_type AS DELIVERY_TYPE,
       l.withdraw_store_code AS WITHDRAW_STORE_CODE,
       l.withdraw_store_name AS WITHDRAW_STORE_NAME,
       l.department_code AS DEPARTMENT_CODE,
       l.department_name AS DEPARTMENT_NAME,
       l.category_code AS CATEGORY_CODE,
       l.category_name AS CATEGORY_NAME,
       l.flag_dad AS FLAG_DAD
FROM invoice_lines l JOIN d ON l.partition_date = d.partition_date
