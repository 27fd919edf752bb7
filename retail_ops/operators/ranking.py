"""Running totals in groups of any size: no task ever holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: Sequence[str], order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the sum of ``value`` over the rows before it in its group.

    The rows are dealt into sorted ranges.  Totals run inside each range, and a
    range's own start comes from the totals of the group's earlier ranges, of which
    there are few.  The ranges are checkpointed, so a repeated task finds the same ones.
    """
    ranges = (rows.repartitionByRange(*[F.col(c) for c in group], *order)
              .withColumn("_range", F.spark_partition_id()).withColumn("_value", value.cast("bigint")).checkpoint())
    inside = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range", *group).agg(F.sum("_value").alias("_total"))
    starts = totals.select(F.col("_range").alias("_of_range"), *[F.col(c).alias(f"_of_{c}") for c in group],
                           F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group],
                  F.col("_range") == F.col("_of_range"))
    counted = ranges.withColumn("_before", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return counted.join(starts, same).select(*rows.columns, (F.col("_start") + F.col("_before")).alias(name))
