"""Streams fed in several shuffled batches end equal to the batch jobs, and restart safely."""

import os
import tempfile

from pyspark.sql import functions as F

from retail_ops.plans import audit, orders
from retail_ops.streaming import audit_stream, orders_stream
from tests.conftest import table_dir

STREAMED = ("order_requests", "order_responses", "payment_responses", "check_observations")


def _split_copy(spark, src, dst, parts=4):
    """Copy the tables into ``dst``, streamed ones as ``parts`` files in shuffled row order."""
    for name in os.listdir(src):
        if not name.endswith(".parquet"):
            continue
        t = name[: -len(".parquet")]
        df = spark.read.parquet(os.path.join(src, name))
        if t in STREAMED:
            df = df.orderBy(F.xxhash64(*[c for c in df.columns if c != "attributes"])).repartition(parts)
        else:
            df = df.coalesce(1)
        df.write.mode("overwrite").parquet(os.path.join(dst, name))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_match_batch_after_several_batches_and_restart(spark):
    work = tempfile.mkdtemp(prefix="run-")
    base = os.path.join(work, "tables")
    _split_copy(spark, table_dir("odd"), base)

    state = os.path.join(work, "replies")
    orders_stream.start_reply_stream(spark, base, state, max_files=1).awaitTermination()
    latest = spark.read.parquet(state + "/current").select(*orders_stream.REPLY_COLUMNS)
    from retail_ops.sources.tables import read_table
    want = orders_stream.current_replies(orders_stream.reply_envelope(
        read_table(spark, base, "order_responses"), read_table(spark, base, "payment_responses")))
    _same(latest, want)
    # a restart with the same checkpoint finds nothing new and changes nothing
    orders_stream.start_reply_stream(spark, base, state, max_files=1).awaitTermination()
    _same(spark.read.parquet(state + "/current").select(*orders_stream.REPLY_COLUMNS), want)

    rstate = os.path.join(work, "reconcile")
    orders_stream.start_reconcile_stream(spark, base, rstate, max_files=1, n_buckets=8).awaitTermination()
    got = spark.read.parquet(rstate + "/result").select("pos", "orderId", "orderStatus", "paymentStatus", "success")
    _same(got, orders.reconcile_orders(spark, base).select("pos", "orderId", "orderStatus", "paymentStatus", "success"))

    astate = os.path.join(work, "audit")
    audit_stream.start_summary_stream(spark, base, astate, max_files=1).awaitTermination()
    got = spark.read.parquet(astate + "/summary").select(*audit_stream.SUMMARY_COLUMNS)
    _same(got, audit.audit_summary(spark, base).select(*audit_stream.SUMMARY_COLUMNS))


def test_default_state_is_kept_per_source_folder(spark):
    small, larger = table_dir("sf0.001"), table_dir("odd")
    a = audit_stream.audit_summary_stream(spark, small).count()
    b = audit_stream.audit_summary_stream(spark, larger).count()
    assert a == audit.audit_summary(spark, small).count()
    assert b == audit.audit_summary(spark, larger).count()
    # running again on the first folder resumes its own state unchanged
    assert audit_stream.audit_summary_stream(spark, small).count() == a


def test_replayed_batch_restores_a_bucket_lost_mid_overwrite(spark):
    import shutil

    from retail_ops.streaming.upsert import keep_latest, merge_into

    work = tempfile.mkdtemp(prefix="run-")
    table = os.path.join(work, "t")
    first = spark.createDataFrame([(k, 1) for k in range(40)], "k int, v int")
    merge_into(first, table, ["k"], 4, keep_latest(["k"], ["v"]), 0, "s1")
    update = spark.createDataFrame([(k, 2) for k in range(0, 40, 3)], "k int, v int")
    merge_into(update, table, ["k"], 4, keep_latest(["k"], ["v"]), 1, "s1")
    want = sorted(tuple(r) for r in spark.read.parquet(table).select("k", "v").collect())
    # As if the driver died after the overwrite removed a bucket and before it renamed the new one in.
    lost = sorted(d for d in os.listdir(table) if d.startswith("_bucket="))[0]
    shutil.rmtree(os.path.join(table, lost))
    merge_into(update, table, ["k"], 4, keep_latest(["k"], ["v"]), 1, "s1")
    assert sorted(tuple(r) for r in spark.read.parquet(table).select("k", "v").collect()) == want
