"""Streams of stored replies and request lines kept reconciled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ops.operators import orders as ops
from retail_ops.session import state_dir_for
from retail_ops.sources.replies import latest_reply
from retail_ops.sources.tables import read_table, read_table_stream
from retail_ops.functions.text import trim_control
from retail_ops.streaming.upsert import (BUCKET, bucket_of, keep_latest, merge_into,
                                         overwrite_buckets, read_buckets, read_stored,
                                         stream_key, touched_buckets)

REPLY_COLUMNS = ("source", "k1", "k2", "fetched_at", "http_status", "body")
# Stored tables are bucketed by order id, so a batch re-reads only its buckets.
N_BUCKETS = 64


def reply_envelope(order_replies: DataFrame, payment_replies: DataFrame) -> DataFrame:
    """Order and payment replies in one shape: ``(source, k1, k2, fetched_at, http_status, body)``."""
    o = order_replies.select(F.lit("order").alias("source"), F.col("tenant").alias("k1"),
                             F.col("order_id").alias("k2"), "fetched_at", "http_status", "body")
    p = payment_replies.select(F.lit("payment").alias("source"), F.col("company_code").alias("k1"),
                               F.col("order_id").alias("k2"), "fetched_at", "http_status", "body")
    return o.unionByName(p)


def current_replies(replies: DataFrame) -> DataFrame:
    """One row per (source, k1, k2): the latest reply (ties: smallest status, smallest body)."""
    return latest_reply(replies, ["source", "k1", "k2"]).select(*REPLY_COLUMNS)


def merge_replies(batch: DataFrame, path: str, batch_id: int, key: str, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Upsert replies into the current-reply table (bucketed by order id, ``k2``)."""
    return merge_into(batch.select(*REPLY_COLUMNS), path, ["k2"], n_buckets, current_replies, batch_id, key)


def _stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None) -> DataFrame:
    return read_table_stream(spark, base_dir, name, max_files)


def start_reply_stream(spark: SparkSession, base_dir: str, state_dir: str,
                       max_files: int | None = None, n_buckets: int = N_BUCKETS):
    """Start the stream that upserts every stored reply into ``state_dir/current``."""
    replies = reply_envelope(_stream(spark, base_dir, "order_responses", max_files),
                             _stream(spark, base_dir, "payment_responses", max_files))
    table = state_dir + "/current"
    key = stream_key(spark, state_dir)
    return (replies.writeStream.foreachBatch(lambda df, bid: merge_replies(df, table, bid, key, n_buckets))
            .option("checkpointLocation", state_dir + "/checkpoint")
            .trigger(availableNow=True).start())


def latest_order_replies(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream both reply tables into the current-reply table and return it once caught up."""
    state = state_dir or state_dir_for(spark, "latest_order_replies", base_dir)
    start_reply_stream(spark, base_dir, state).awaitTermination()
    return spark.read.parquet(state + "/current").select(*REPLY_COLUMNS)


# ---------------------------------------------------------------- reconciliation

LINE_COLUMNS = ("pos", "tenant", "order_id")


def _as_order_replies(current: DataFrame) -> DataFrame:
    return current.filter(F.col("source") == "order").select(
        F.col("k1").alias("tenant"), F.col("k2").alias("order_id"), "fetched_at", "http_status", "body")


def _as_payment_replies(current: DataFrame) -> DataFrame:
    return current.filter(F.col("source") == "payment").select(
        F.col("k1").alias("company_code"), F.col("k2").alias("order_id"), "fetched_at", "http_status", "body")


def _order_key(order_id: Column) -> Column:
    return trim_control(order_id)


def reconcile_batch(batch: DataFrame, tenants: DataFrame, state: str, batch_id: int, key: str,
                    n_buckets: int = N_BUCKETS) -> None:
    """Merge one micro-batch of request lines and replies, then refresh the touched buckets.

    Request lines, current replies and results are all bucketed by order id.
    The buckets touched by the batch (its lines' ids and its replies' ids)
    are re-read, every line in them is reconciled against the current
    replies of the same buckets, and those result buckets are overwritten.
    A reply that arrives after its line was reported thus revises it.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        new_lines = batch.filter(F.col("kind") == "line").select(*LINE_COLUMNS)
        replies = batch.filter(F.col("kind") == "reply").select(*REPLY_COLUMNS)
        lines_path, replies_path, result_path = state + "/lines", state + "/current", state + "/result"
        merge_into(new_lines, lines_path, [_order_key(F.col("order_id"))], n_buckets,
                   keep_latest(["pos"], ["pos"]), batch_id, key)
        merge_replies(replies, replies_path, batch_id, key, n_buckets)
        touched = new_lines.select(bucket_of([_order_key(F.col("order_id"))], n_buckets).alias(BUCKET)) \
            .unionByName(replies.select(bucket_of(["k2"], n_buckets).alias(BUCKET)))
        buckets = touched_buckets(touched)
        if not buckets:
            return
        lines = read_buckets(spark, lines_path, buckets)
        if lines is None:
            return
        lines = lines.select(*LINE_COLUMNS)
        current = read_buckets(spark, replies_path, buckets)
        current = (current.select(*REPLY_COLUMNS) if current is not None
                   else spark.createDataFrame([], replies.schema))
        rows = ops.reconcile(ops.reconciliation_detail(
            lines, tenants, _as_order_replies(current), _as_payment_replies(current)))
        overwrite_buckets(rows.withColumn(BUCKET, bucket_of(["orderId"], n_buckets)), result_path,
                          batch_id, key)
    finally:
        batch.unpersist()


def start_reconcile_stream(spark: SparkSession, base_dir: str, state_dir: str,
                           max_files: int | None = None, n_buckets: int = N_BUCKETS):
    """Start the stream that keeps ``state_dir/result`` reconciled as lines and replies arrive."""
    tenants = read_table(spark, base_dir, "tenant_settings")
    lines = _stream(spark, base_dir, "order_requests", max_files).select(
        F.lit("line").alias("kind"), *LINE_COLUMNS)
    replies = reply_envelope(_stream(spark, base_dir, "order_responses", max_files),
                             _stream(spark, base_dir, "payment_responses", max_files)) \
        .withColumn("kind", F.lit("reply"))
    both = lines.unionByName(replies, allowMissingColumns=True)
    key = stream_key(spark, state_dir)
    return (both.writeStream.foreachBatch(
        lambda df, bid: reconcile_batch(df, tenants, state_dir, bid, key, n_buckets))
            .option("checkpointLocation", state_dir + "/checkpoint")
            .trigger(availableNow=True).start())


def reconcile_orders_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream request lines and replies into a stored reconciliation table; return it caught up."""
    state = state_dir or state_dir_for(spark, "reconcile_orders_stream", base_dir)
    start_reconcile_stream(spark, base_dir, state).awaitTermination()
    result = read_stored(spark, state + "/result")
    if result is None:
        return spark.createDataFrame([], "pos bigint, orderId string, orderStatus string, "
                                         "paymentStatus string, success boolean")
    return result.select("pos", "orderId", "orderStatus", "paymentStatus", "success")
