"""Line-oriented text files with their position in the file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text file(s) at ``path`` numbered 1, 2, ... in file order.

    Line numbers come from per-block line counts: one small aggregate per
    file block gives each block's first number, and a line's number is that
    plus its offset within the block.  No step orders all lines in one task.
    """
    lines = with_file_position(spark.read.text(path)).withColumnRenamed("value", "text")
    return number_file_rows(lines).withColumnRenamed("row_no", "line_no")


def number_file_rows(df: DataFrame, first: int = 1) -> DataFrame:
    """Number the rows of a file scan ``first, first+1, ...`` in file order.

    ``df`` must carry ``_file``, ``_block`` and ``_row`` (file path, block
    start and ``monotonically_increasing_id()``) taken right at the scan.
    The result drops them and adds ``row_no``.
    """
    blocks = df.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_row").alias("_first_row"))
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_start", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    numbered = df.join(blocks.drop("_n"), ["_file", "_block"])
    no = (F.col("_start") + F.col("_row") - F.col("_first_row") + first).alias("row_no")
    rest = [c for c in df.columns if c not in ("_file", "_block", "_row")]
    return numbered.select(no, *rest)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file``, ``_block`` and ``_row`` to a freshly read file DataFrame."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_row"))
