"""Connected components of link graphs that Spark holds in pieces."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ops.session import new_run_dir

# Links from one member of a local component to the members below it.
FAN_OUT = 32


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what the links (a, b) connect.

    Each component becomes a shallow tree whose nodes have at most ``FAN_OUT``
    children, so no single member gathers the links of a large component.
    """
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            break
        label = new
    order = np.argsort(label, kind="stable")
    first = np.searchsorted(label[order], label[order])
    rank = np.arange(len(order)) - first
    parent = order[first + np.maximum(rank - 1, 0) // FAN_OUT]
    return ids[order[rank > 0]], ids[parent[rank > 0]]


def _stored(table: DataFrame) -> DataFrame:
    """``table``, written and read again, so that Spark plans with its true size.

    A checkpoint keeps the size that Spark had estimated, and a join's estimate is
    the product of its sides'.  Each round of joins would multiply the digits of
    that number, until it alone fills the driver's memory.
    """
    folder = new_run_dir(table.sparkSession, "components")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every end of ``links`` (columns a and b).

    Each round points every id at its smallest neighbour, follows these pointers
    two steps further, and replaces all ids in the links by where they point.
    Links inside a component vanish that way, and the loop ends with the last.
    """
    left = _stored(links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b").distinct())
    labels = left.select(F.col("a").alias("id")).union(left.select("b")).distinct().select("id", F.col("id").alias("component"))
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        near = _stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("to")))
        hop = lambda table: (table.join(near.select(F.col("id").alias("to"), F.col("to").alias("next")), "to")
                             .select("id", F.col("next").alias("to")))
        far = _stored(hop(hop(near)))
        renamed = lambda table, column: (table.join(far.withColumnRenamed("id", column), column, "left")
                                         .withColumn(column, F.coalesce("to", column)).drop("to"))
        left = _stored(renamed(renamed(left, "a"), "b").where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        labels = _stored(renamed(labels, "component").select("id", "component"))
    return labels
