"""Order reconciliation jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ops.operators import orders as ops
from retail_ops.session import new_run_dir
from retail_ops.sinks.csv import read_csv_report, write_csv_report
from retail_ops.sources.tables import read_table
from retail_ops.sources.text import number_lines


def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "order_requests"),
            read_table(spark, base_dir, "tenant_settings"),
            read_table(spark, base_dir, "order_responses"),
            read_table(spark, base_dir, "payment_responses"))


def detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept request line with documents, flags, outcome and error (all columns)."""
    return ops.reconciliation_detail(*_tables(spark, base_dir))


def reconcile_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every requested order line: order document, payment status, local dates, outcome."""
    return ops.reconcile(detail(spark, base_dir))


def order_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success flag, outcome case and error message per requested order line."""
    return ops.order_outcome(detail(spark, base_dir))


# Replies fetched after this time are what is new in a later run, unless another time is given.
FIRST_RUN = dt.datetime(2026, 1, 1)


def order_reconciliation_changes(spark: SparkSession, base_dir: str, earlier: dt.datetime = FIRST_RUN,
                                 later: dt.datetime | None = None) -> DataFrame:
    """Lines whose outcome changed between two runs, each seeing the replies fetched up to its time (None: all)."""
    requests, tenants, order_replies, payment_replies = _tables(spark, base_dir)

    def run(until: dt.datetime | None) -> DataFrame:
        seen = F.lit(True) if until is None else F.col("fetched_at") <= F.lit(until.isoformat(" ")).cast("timestamp_ntz")
        return ops.reconciliation_detail(requests, tenants, order_replies.where(seen), payment_replies.where(seen))

    return ops.outcome_changes(run(earlier), run(later))


def order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant batch: total, succeeded and failed lines with truncated percentages."""
    return ops.order_summary(detail(spark, base_dir), read_table(spark, base_dir, "tenant_settings"))


def order_failure_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and failure reason: failed lines and the distinct orders they cover."""
    return ops.order_failure_reasons(detail(spark, base_dir))


def read_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned order id list: trimmed, blanks dropped, order and repeats kept."""
    return ops.read_order_ids(read_table(spark, base_dir, "order_requests"))


def resolve_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company code of every request line's tenant; an unknown tenant fails the job."""
    return ops.resolve_tenant(read_table(spark, base_dir, "order_requests"),
                              read_table(spark, base_dir, "tenant_settings")) \
        .select("pos", "tenant_key", "company_code")


def parse_order_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed current order document per (tenant, order_id)."""
    return ops.parse_order_docs(read_table(spark, base_dir, "order_responses"))


def parse_payment_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed current payment document per (company_code, order_id)."""
    return ops.parse_payment_docs(read_table(spark, base_dir, "payment_responses"))


def join_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept request line with whether its order was fetched and found."""
    req, ten, orders, _ = _tables(spark, base_dir)
    return ops.join_orders(ops.order_lines(req, ten, orders))


def join_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept request line with its payment reply, when the payment is looked up."""
    return ops.join_payments(detail(spark, base_dir))


def payment_lookup_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable orders flagged when their payment system needs no gateway lookup."""
    return ops.payment_lookup_gate(read_table(spark, base_dir, "order_responses"))


def first_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """First payment of the first transaction of each usable order document."""
    return ops.first_payment(read_table(spark, base_dir, "order_responses"))


def cancellation_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellation and first cancellation-request dates in Lima local time."""
    return ops.cancellation_dates(read_table(spark, base_dir, "order_responses"))


def to_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order creation times converted to Lima local time."""
    return ops.creation_local_time(read_table(spark, base_dir, "order_responses"))


def reformat_wall_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment dates reprinted with their wall-clock time."""
    return ops.payment_wall_clock(read_table(spark, base_dir, "payment_responses"))


def payment_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant: successful lines by payment status and method."""
    return ops.payment_status_mix(detail(spark, base_dir))


def order_reply_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant: how often orders were re-fetched and whether their status changed."""
    return ops.order_reply_retries(read_table(spark, base_dir, "order_responses"))


def report_rows(reconciled: DataFrame) -> DataFrame:
    """Reconciliation rows as report text: ``orderIsCompleted`` prints null as 'null'."""
    cols = []
    for c in ops.REPORT_COLUMNS:
        col = F.col(c)
        if c == "orderIsCompleted":
            col = F.coalesce(col.cast("string"), F.lit("null"))
        elif c == "success":
            col = col.cast("string")
        cols.append(col.alias(c))
    return reconciled.select("pos", *cols)


def write_orders_csv(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write the reconciliation report as CSV (header, list order) and read its rows back."""
    path = (run_dir or new_run_dir(spark, "orders_csv")) + "/report"
    write_csv_report(report_rows(reconcile_orders(spark, base_dir)), path, order_by=("pos",))
    return read_csv_report(spark, path, list(ops.REPORT_COLUMNS))


def order_requests_from_file(spark: SparkSession, path: str, tenant: str) -> DataFrame:
    """An order id list stored as a text file: one raw line per id, ``pos`` = line number.

    Lines are kept as written (cleaning happens in the job), so blanks,
    surrounding white space and repeats survive until then.  A missing
    file fails the job.
    """
    lines = number_lines(spark, path)
    return lines.select(F.col("line_no").alias("pos"), F.lit(tenant).alias("tenant"),
                        F.col("text").alias("order_id"))


def run_reconciliation(spark: SparkSession, base_dir: str, run_dir: str,
                       requests: DataFrame | None = None) -> dict:
    """The reconciliation job: CSV report, per-tenant summary and timing under ``run_dir``.

    ``requests`` defaults to the stored ``order_requests`` table; pass
    :func:`order_requests_from_file` to reconcile a raw id list.  The tenant
    check runs first, so an unknown tenant fails the job before anything is
    written.  Rerunning with the same ``run_dir`` replaces the run's output.
    """
    started = time.monotonic()
    req, ten, orders_t, pays = _tables(spark, base_dir)
    if requests is not None:
        req = requests
    ops.resolve_tenant(req, ten).write.format("noop").mode("overwrite").save()
    detail_df = ops.reconciliation_detail(req, ten, orders_t, pays)
    write_csv_report(report_rows(ops.reconcile(detail_df)), run_dir + "/report", order_by=("pos",))
    summary = ops.order_summary(detail_df, ten)
    summary.write.mode("overwrite").json(run_dir + "/summary")
    elapsed = time.monotonic() - started
    spark.createDataFrame([(elapsed,)], "seconds double").write.mode("overwrite").json(run_dir + "/timing")
    return {"summary": [r.asDict() for r in spark.read.json(run_dir + "/summary").collect()],
            "seconds": elapsed}
