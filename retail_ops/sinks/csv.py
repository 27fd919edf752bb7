"""CSV reports: header line, comma separators, RFC 4180 quoting.

A field is quoted only when it holds a comma, a double quote, a line feed or
a carriage return, with inner quotes doubled.  Null and empty text are both
written as an empty field, and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ops.sources.text import number_file_rows, with_file_position

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv_report(df: DataFrame, path: str, order_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a CSV report under ``path``, replacing it.

    The header is the column names (``order_by`` columns are used for
    ordering only and not written).  Rows follow in ``order_by`` order.
    """
    cols = [c for c in df.columns if c not in order_by]
    fields = F.array(*[F.col(c).cast("string") for c in cols]).alias("fields")
    return write_csv_records(df.sparkSession, cols, df.select(*order_by, fields), path, order_by)


def read_csv_report(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of a written CSV report, every column as text; an empty field reads as ''."""
    recs = _numbered_records(spark, path, len(columns)).filter(F.col("row_no") >= 1)
    return recs.select(*[F.coalesce(F.col(f"_c{i}"), F.lit("")).alias(c) for i, c in enumerate(columns)])


def csv_field(c: Column) -> Column:
    """One CSV field: quoted when it holds a comma, quote, LF or CR; null is empty."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike('[,"\\r\\n]'), quoted).otherwise(F.coalesce(c, F.lit("")))


def csv_line(fields: Column) -> Column:
    """A CSV record from an array of text fields."""
    return F.array_join(F.transform(fields, csv_field), ",", "")


def write_csv_records(spark: SparkSession, header: list[str], records: DataFrame, path: str,
                      order_by: tuple[str, ...] = ("pos",)) -> str:
    """Write a CSV with ``header`` and ``records`` (``fields`` array plus ordering columns).

    The header goes to the first part file and records follow in range
    partitions of ``order_by``, so reading the part files in name order
    gives the records in that order.  Column names are written as given,
    so names that differ only by case, or equal a fixed column, stay
    separate.  Spark's own CSV writer is not used because it also quotes
    fields that start with '#' and skips records that render empty.
    """
    head = spark.createDataFrame([(header,)], "fields array<string>").coalesce(1) \
        .select(csv_line(F.col("fields")).alias("text"))
    body = records
    if order_by:
        body = body.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    body = body.select(csv_line(F.col("fields")).alias("text"))
    head.unionByName(body).write.mode("overwrite").option("encoding", "UTF-8").text(path)
    return path


def _numbered_records(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    schema = ", ".join(f"_c{i} string" for i in range(n_fields))
    opts = dict(READ_OPTIONS, header="false", maxColumns=str(n_fields + 1))
    df = with_file_position(spark.read.options(**opts).schema(schema).csv(path))
    return number_file_rows(df, first=0)


def read_csv_records(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Records of a written CSV as ``(rec_no, field_no, value)``; the header is record 0."""
    numbered = _numbered_records(spark, path, n_fields)
    vals = F.array(*[F.coalesce(F.col(f"_c{i}"), F.lit("")) for i in range(n_fields)])
    return numbered.select(F.col("row_no").alias("rec_no"), F.posexplode(vals).alias("_i", "value")) \
        .select("rec_no", (F.col("_i") + 1).cast("int").alias("field_no"), "value")
