"""Per-run audit summaries kept current while observations stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_ops.operators import audit as ops
from retail_ops.session import state_dir_for
from retail_ops.sources.tables import read_table_stream
from retail_ops.streaming.upsert import (BUCKET, bucket_of, merge_into, overwrite_buckets, read_stored,
                                         stream_key)

N_BUCKETS = 64
SUMMARY_COLUMNS = ("run_id", "total_tests", "unauthorized_access", "critical", "high",
                   "overall_risk", "compromised")


def _first_copy(df: DataFrame) -> DataFrame:
    return ops.distinct_observations(df)


def summary_batch(batch: DataFrame, state: str, batch_id: int, key: str, n_buckets: int = N_BUCKETS) -> None:
    """Store the batch's observations, then recompute the summaries of the buckets it touched.

    Observations and summaries are both bucketed by run, so a run's rows
    are re-read from the touched buckets only, and each touched summary
    bucket is rewritten whole.  A late sign-in success thus re-admits the
    run's dependent checks on the next refresh.
    """
    merged = merge_into(batch, state + "/observations", ["run_id"], n_buckets, _first_copy, batch_id, key)
    summary = ops.audit_summary(ops.gate(ops.classify(merged.drop(BUCKET))))
    overwrite_buckets(summary.withColumn(BUCKET, bucket_of(["run_id"], n_buckets)),
                      state + "/summary", batch_id, key)


def start_summary_stream(spark: SparkSession, base_dir: str, state_dir: str,
                         max_files: int | None = None, n_buckets: int = N_BUCKETS):
    """Start the stream that keeps ``state_dir/summary`` current as observations arrive."""
    obs = read_table_stream(spark, base_dir, "check_observations", max_files)
    key = stream_key(spark, state_dir)
    return (obs.writeStream.foreachBatch(lambda df, bid: summary_batch(df, state_dir, bid, key, n_buckets))
            .option("checkpointLocation", state_dir + "/checkpoint")
            .trigger(availableNow=True).start())


def audit_summary_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream observations into a stored per-run summary table; return it once caught up."""
    state = state_dir or state_dir_for(spark, "audit_summary_stream", base_dir)
    start_summary_stream(spark, base_dir, state).awaitTermination()
    result = read_stored(spark, state + "/summary")
    if result is None:
        return spark.createDataFrame([], ", ".join(
            ["run_id string"] + [f"{c} bigint" for c in SUMMARY_COLUMNS[1:5]]
            + ["overall_risk string", "compromised boolean"]))
    return result.select(*SUMMARY_COLUMNS)
