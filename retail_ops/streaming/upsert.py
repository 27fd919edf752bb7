"""Key-bucketed Parquet tables updated from ``foreachBatch`` sinks.

A stored table is partitioned by ``_bucket``, a hash of its bucket columns
modulo a fixed bucket count.  A micro-batch rewrites only the buckets it
touches: their stored rows and the batch rows are combined, staged under
``<path>_staging/<stream key>/batch=<id>``, then written over those buckets
with dynamic partition overwrite.

Failures: a micro-batch that did not finish is replayed by the stream with
the same batch id.  If its staged rows are complete (Spark's ``_SUCCESS``
marker), the replay writes them again instead of recombining, because the
table may have lost a bucket between the delete and the rename of the
overwrite; if they are not complete, the table was not touched yet and the
rows are recombined.  The stream key changes when a stream starts from a
new checkpoint, so its batch ids never meet an old staging folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKET = "_bucket"


def bucket_of(cols: list[Column | str], n_buckets: int) -> Column:
    """Bucket number of a row: a hash of ``cols`` modulo ``n_buckets``."""
    return F.pmod(F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols]),
                  F.lit(n_buckets)).cast("int")


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file at ``path`` exists (read through the file source, so any file system works)."""
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def touched_buckets(df: DataFrame) -> list[int]:
    """The distinct ``_bucket`` values of ``df``; at most the table's bucket count."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def read_buckets(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame | None:
    """Rows of the given buckets only (a partition filter on ``_bucket``)."""
    stored = read_stored(spark, path)
    if stored is None:
        return None
    return stored.filter(F.col(BUCKET).isin(buckets))


def overwrite_buckets(rows: DataFrame, path: str, batch_id: int, key: str) -> DataFrame:
    """Stage ``rows`` (which carry ``_bucket``) once, then write them over their buckets at ``path``."""
    spark = rows.sparkSession
    staging = f"{path}_staging/{key}/batch={batch_id}"
    if not file_exists(spark, staging + "/_SUCCESS"):
        # Clustered by bucket, so each bucket is written by one task: one file per bucket.
        rows.repartition(BUCKET).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    return staged


def merge_into(batch: DataFrame, path: str, bucket_cols: list[Column | str], n_buckets: int,
               reduce: Callable[[DataFrame], DataFrame], batch_id: int, key: str) -> DataFrame:
    """Merge ``batch`` into the table at ``path``, rewriting only the buckets it touches.

    ``reduce`` must return one row per key and prefer the newest row.
    Returns the merged rows of the touched buckets (with ``_bucket``).
    """
    spark = batch.sparkSession
    b = batch.withColumn(BUCKET, bucket_of(bucket_cols, n_buckets))
    buckets = touched_buckets(b)
    if not buckets:
        return b
    stored = read_buckets(spark, path, buckets)
    if stored is not None:
        b = stored.unionByName(b, allowMissingColumns=True)
    merged = reduce(b.drop(BUCKET)).withColumn(BUCKET, bucket_of(bucket_cols, n_buckets))
    return overwrite_buckets(merged, path, batch_id, key)


def stream_key(spark: SparkSession, state_dir: str) -> str:
    """Identity of the stream whose checkpoint is ``state_dir/checkpoint``.

    Kept in ``state_dir/stream_key``; a new one is made whenever the
    checkpoint does not exist yet, so staging folders of an earlier
    checkpoint are never mistaken for this stream's.
    """
    key_path = state_dir + "/stream_key"
    if file_exists(spark, state_dir + "/checkpoint/metadata") and file_exists(spark, key_path + "/_SUCCESS"):
        return spark.read.text(key_path).first()[0]
    key = uuid.uuid4().hex
    spark.createDataFrame([(key,)], "value string").coalesce(1).write.mode("overwrite").text(key_path)
    return key


def keep_latest(keys: list[str], order: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Reduce to one row per key: the row with the greatest ``order`` struct."""
    def reduce(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in keys]
        best = F.max_by(F.struct(*rest), F.struct(*order))
        return df.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])
    return reduce
