"""Plain text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_ops.sources.text import number_lines


def write_text_report(lines: DataFrame, path: str, order_by: tuple[str, ...] = ()) -> str:
    """Write the ``text`` column of ``lines`` as UTF-8 text under ``path``, replacing it.

    With ``order_by`` the lines are range-partitioned and sorted on those
    columns, so part files follow one another in that order; without it the
    DataFrame's partition order is kept.
    """
    df = lines
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    df.select("text").write.mode("overwrite").option("encoding", "UTF-8").text(path)
    return path


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, text)`` of a written report, numbered from 1 in file order."""
    return number_lines(spark, path)


def write_lines_or_nothing(lines: DataFrame, path: str, order_by: tuple[str, ...]) -> bool:
    """Write ``lines`` unless there are none; return whether a file was written."""
    if lines.isEmpty():
        return False
    write_text_report(lines, path, order_by)
    return True


def empty_lines(spark: SparkSession) -> DataFrame:
    """An empty ``(line_no, text)`` result, for reports that wrote no file."""
    return spark.createDataFrame([], "line_no bigint, text string")



