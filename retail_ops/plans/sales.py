"""Sales extract jobs over a folder of stored tables.

Jobs that take a partition date ``date`` use, when it is None, the date with
the most stored lines (earliest on ties).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ops.operators import sales as ops
from retail_ops.operators.orders import usable_orders
from retail_ops.session import new_run_dir, state_dir_for
from retail_ops.sinks.text import read_text_report, write_text_report
from retail_ops.sources.tables import SALES_COLUMNS, read_table
from retail_ops.streaming.upsert import file_exists


def _lines(spark: SparkSession, base_dir: str, view: str = "invoice_lines") -> DataFrame:
    return read_table(spark, base_dir, view)


def _keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cipher_keys")


def _date(lines: DataFrame, date: dt.date | None) -> dt.date:
    return date if date is not None else ops.default_partition_date(lines)


def scan_sales_partition(spark: SparkSession, base_dir: str, date: dt.date | None = None) -> DataFrame:
    """One partition date of the sales view, every column unchanged."""
    lines = _lines(spark, base_dir)
    return ops.scan_partition(lines, _date(lines, date))


def project_sales(spark: SparkSession, base_dir: str, date: dt.date | None = None,
                  profile: str = "row_aad") -> DataFrame:
    """A partition's lines in the tenant profile's column order and case (ciphertext kept)."""
    lines = _lines(spark, base_dir)
    return ops.layout(ops.scan_partition(lines, _date(lines, date)), ops.PROFILES[profile])


def attach_keys(spark: SparkSession, base_dir: str, date: dt.date | None = None) -> DataFrame:
    """Each line of a partition date with its five decryption keys."""
    lines = _lines(spark, base_dir)
    keyed = ops.attach_keys(ops.scan_partition(lines, _date(lines, date)), _keys(spark, base_dir))
    return keyed.select("internal_code", "sku_code", *[f"key_{s}" for s in ops.PROTECTED.values()])


def decrypt_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plaintext of the five protected customer columns of every line."""
    return ops.decrypt_columns(_lines(spark, base_dir), _keys(spark, base_dir))


def pad_national_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decrypted national ids with short DNIs padded to eight characters."""
    return ops.pad_documents(_lines(spark, base_dir), _keys(spark, base_dir))


def render_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rendering of product, store, category and decrypted e-mail cells."""
    return ops.render_cells(_lines(spark, base_dir), _keys(spark, base_dir))


def sales_extract(spark: SparkSession, base_dir: str, date: dt.date | None = None,
                  profile: str = "row_aad", on_error: str = "fail", view: str = "invoice_lines") -> DataFrame:
    """One partition date of a sales view decrypted, padded and de-duplicated, in the profile's layout."""
    lines = _lines(spark, base_dir, view)
    return ops.sales_extract(lines, _keys(spark, base_dir), _date(lines, date), ops.PROFILES[profile],
                             on_error)


# Each tenant's sales view and the profile that it is protected with.
SALES_VIEWS = {"invoice_lines": "row_aad", "casaluna_lines": "const_aad"}


def sales_extract_const_aad(spark: SparkSession, base_dir: str, date: dt.date | None = None,
                            view: str = "casaluna_lines") -> DataFrame:
    """One partition date of a view protected with constant associated data."""
    return sales_extract(spark, base_dir, date, "const_aad", view=view)


def sales_extract_all_views(spark: SparkSession, base_dir: str, date: dt.date | None = None,
                            views: dict[str, str] | None = None) -> DataFrame:
    """One day's extract of every view in ``views`` (table name: profile), in one table.

    Without ``date``, the day with the most lines in all views together is used.
    """
    views = SALES_VIEWS if views is None else views
    unknown = sorted({*views.values()} - {*ops.PROFILES})
    if unknown or not views:
        raise ValueError(f"unknown profiles: {', '.join(unknown)}" if unknown else "no sales view given")
    days = [_lines(spark, base_dir, v).select("partition_date") for v in views]
    day = _date(reduce(DataFrame.unionAll, days), date)
    parts = []
    for view, profile in views.items():
        extract = sales_extract(spark, base_dir, day, profile, view=view)
        extract = extract.toDF(*[c.lower() for c in extract.columns])
        if "source" not in extract.columns:
            extract = extract.withColumn("source", F.lit(None).cast("string"))
        parts.append(extract.select(F.lit(view).alias("sales_view"), *SALES_COLUMNS))
    return reduce(DataFrame.unionAll, parts)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per identified customer over the whole sales history."""
    return ops.customer_history(_lines(spark, base_dir), _keys(spark, base_dir))


def match_orders_to_sales(spark: SparkSession, base_dir: str, tenant: str = "casaluna",
                          view: str = "casaluna_lines") -> DataFrame:
    """A tenant's orders against the lines of its own sales view."""
    replies = read_table(spark, base_dir, "order_responses").where(F.col("tenant") == tenant)
    return ops.match_orders_to_sales(usable_orders(replies), _lines(spark, base_dir, view))


def sample_sales(spark: SparkSession, base_dir: str, date: dt.date | None = None,
                 order_by: list[str] | None = None, n: int = 10) -> DataFrame:
    """At most ``n`` distinct rows of a partition's extract; the first ``n`` in ``order_by`` if given."""
    extract = sales_extract(spark, base_dir, date)
    if order_by:
        extract = extract.orderBy(*order_by)
    return extract.limit(n)


def distinct_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition date: stored lines and distinct lines after decryption."""
    return ops.distinct_sales(_lines(spark, base_dir), _keys(spark, base_dir))


def write_sales_tsv(spark: SparkSession, base_dir: str, date: dt.date | None = None,
                    run_dir: str | None = None) -> DataFrame:
    """Write a partition's extract as a tab-separated text report and return its lines."""
    path = (run_dir or new_run_dir(spark, "sales_tsv")) + "/report"
    write_text_report(ops.report_lines(sales_extract(spark, base_dir, date)), path)
    return read_text_report(spark, path)


def sales_extract_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           profile: str = "row_aad") -> DataFrame:
    """Write the extract of every partition date, partitioned by date, and read it back.

    Each date's source rows leave a fingerprint beside the output.  A date is
    computed again when its fingerprint has changed or its output is missing, so
    late lines arrive and a stopped run is finished by running it again.  Dates
    that the source no longer has are left out of the result.
    """
    prof = ops.PROFILES[profile]
    out = out_dir or state_dir_for(spark, f"sales_backfill_{profile}", base_dir)
    part_col = prof.out_name("partition_date")
    lines = _lines(spark, base_dir)
    # one row per date, so these lists are small
    now = {r[0]: tuple(r[1:]) for r in lines.groupBy("partition_date").agg(
        F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*lines.columns), F.lit(1 << 31)))).collect()}
    written, before = _written_dates(spark, out, part_col), {}
    if written is not None:
        kept = {r[0] for r in written.collect()}
        before = {d: seen for d, seen in _fingerprints(spark, out, profile).items() if d in kept}
    todo = [d for d, seen in now.items() if before.get(d) != seen]
    if todo or written is None:
        # a literal list lets Spark read only the folders of these dates when the view is partitioned by date
        extract = ops.backfill_extract(lines.filter(F.col("partition_date").isin(todo)), _keys(spark, base_dir), prof)
        (extract.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part_col).parquet(out))
        spark.createDataFrame([(d, *seen) for d, seen in now.items()], "day date, n bigint, hashes bigint").coalesce(1).write.mode(
            "overwrite").parquet(f"{out}/_source_{profile}")
    stored = spark.read.parquet(out).filter(F.col(part_col).isin([*now]))
    return stored.select(*[prof.out_name(c) for c in prof.columns()])


def _fingerprints(spark: SparkSession, out: str, profile: str) -> dict[dt.date, tuple[int, int]]:
    """What each date's source rows looked like when it was written; empty if that is not known."""
    path = f"{out}/_source_{profile}"
    if not file_exists(spark, f"{path}/_SUCCESS"):
        return {}
    return {r[0]: (r[1], r[2]) for r in spark.read.parquet(path).collect()}


def rewrite_sales_date(spark: SparkSession, base_dir: str, out_dir: str, date: dt.date,
                       profile: str = "row_aad") -> None:
    """Recompute one partition date of a backfill, replacing only that date."""
    prof = ops.PROFILES[profile]
    extract = ops.sales_extract(_lines(spark, base_dir), _keys(spark, base_dir), date, prof)
    (extract.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(prof.out_name("partition_date")).parquet(out_dir))


def _written_dates(spark: SparkSession, out: str, part_col: str) -> DataFrame | None:
    try:
        return spark.read.parquet(out).select(part_col).distinct()
    except Exception as exc:  # a first run has no output yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def late_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition date: lines stored after their sale date and the largest lag."""
    return ops.late_sales_lines(_lines(spark, base_dir))


# Default text of the ad-hoc query: lines and revenue per store and partition date.
STORE_DAY_TOTALS_SQL = """
SELECT partition_date, sale_store_code, count(*) AS lines,
       count(DISTINCT internal_code) AS sales, sum(price * quantity) AS revenue
FROM invoice_lines
GROUP BY partition_date, sale_store_code
"""


def adhoc_sql(spark: SparkSession, base_dir: str, sql: str = STORE_DAY_TOTALS_SQL,
              args: dict | None = None, tables: tuple[str, ...] = ("invoice_lines", "cipher_keys")) -> DataFrame:
    """Run the caller's SQL over the stored tables, registered as temporary views."""
    for name in tables:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def run_sales_extract(spark: SparkSession, base_dir: str, run_dir: str,
                      date: dt.date | None = None) -> int:
    """The extract job for one date: decrypted rows as Parquet, then the text report from them.

    Only partition ``date`` is read; duplicates are removed after
    decryption; the report is written from the stored extract, so the
    decryption runs once.  Returns the number of extract rows.
    """
    extract = sales_extract(spark, base_dir, date)
    extract.write.mode("overwrite").parquet(run_dir + "/extract")
    stored = spark.read.parquet(run_dir + "/extract")
    write_text_report(ops.report_lines(stored), run_dir + "/report")
    return stored.count()
