"""Stored tables of the four source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_TABLES = ("tenant_settings", "order_requests", "order_responses", "payment_responses")
SALES_TABLES = ("invoice_lines", "casaluna_lines", "cipher_keys")
DIRECTORY_TABLES = ("user_requests", "directory_users", "role_memberships", "role_catalogue", "directory_replies",
                    "directory_errors")
AUDIT_TABLES = ("check_observations", "bucket_objects")


# Columns of the sales view, in view order.
SALES_COLUMNS = (
    "partition_date", "source", "internal_code", "sell_tenant_id", "dispatch_tenant_id",
    "order_id", "sale_note_number", "invoice_number", "store_type", "sale_date",
    "sale_store_code", "sale_store_name", "pos", "sequence", "total_amount_order",
    "document_type", "id_document_type", "ruc_company", "transaction_type", "customer_document",
    "customer_document_type", "customer_name", "customer_last_name", "customer_email",
    "customer_phone", "sku_code", "product_name", "quantity", "measurement_unit",
    "origin_store_code", "origin_store_name", "origin_store_type", "price", "brand",
    "current_state", "current_state_description", "delivery_date", "delivery_mode",
    "delivery_type", "withdraw_store_code", "withdraw_store_name", "department_code",
    "department_name", "category_code", "category_name", "flag_dad")
# Column types of the sales view that are not text.
_SALES_DATES = ("partition_date", "sale_date", "delivery_date")
_SALES_AMOUNTS = ("total_amount_order", "quantity", "price")
_SALES_CIPHERTEXT = ("customer_document", "customer_name", "customer_last_name", "customer_email",
                     "customer_phone")


def _sales_type(c: str) -> str:
    if c in _SALES_DATES:
        return "date"
    if c in _SALES_AMOUNTS:
        return "decimal(18,2)"
    return "binary" if c in _SALES_CIPHERTEXT else "string"


# Declared schemas of the stored tables.  Reading with a declared schema
# skips schema inference from file footers when a job opens its tables.
TABLE_SCHEMAS = {
    "tenant_settings": "tenant string, company_code string, account_host string",
    "order_requests": "pos bigint, tenant string, order_id string",
    "order_responses": "tenant string, order_id string, fetched_at timestamp_ntz, http_status int, body string",
    "payment_responses": "company_code string, order_id string, fetched_at timestamp_ntz, http_status int, "
                         "body string",
    "invoice_lines": ", ".join(f"{c} {_sales_type(c)}" for c in SALES_COLUMNS),
    "casaluna_lines": ", ".join(f"{c} {_sales_type(c)}" for c in SALES_COLUMNS if c != "source"),
    "cipher_keys": "code string, key binary",
    "user_requests": "pos bigint, user_ref string",
    "directory_users": "pos bigint, id string, userPrincipalName string, displayName string, "
                       "department string, jobTitle string, accountEnabled boolean, mail string",
    "role_memberships": "user_id string, pos bigint, member_type string, id string, displayName string, "
                        "description string",
    "role_catalogue": "id string, displayName string, description string",
    "directory_replies": "pos bigint, scan_date date, resource string, user_id string, http_status int, body string",
    "directory_errors": "user_ref string, stage string, http_status int, message string",
    "check_observations": "run_id string, suite string, target string, seq int, check_id string, "
                          "has_token boolean, http_status int, fallback_status int, payload_count int, "
                          "error string, attributes map<string,string>, observed_at timestamp_ntz",
    "bucket_objects": "listing_id string, pos bigint, name string, size string, contentType string, "
                      "updated string, generation string",
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet (a file or a folder) under ``base_dir``.

    Known tables are read with their declared schema; others are inferred.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def is_single_file(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Whether table ``name`` is stored as one Parquet file rather than a folder of files."""
    path = table_path(base_dir, name).rstrip("/")
    files = read_table(spark, base_dir, name).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path)


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a streaming source: files added to it later are picked up.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream source watches folders.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(read_table(spark, base_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_single_file(spark, base_dir, name):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
