"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree starts with all documents and splits each node at the byte-weighted
median of its widest dimension (text length, language or source), until each
leaf holds its share of the bytes.  Medians come from histograms that Spark
counts for all nodes of a level at once and then narrows down, so no node is
ever gathered in one place.

Languages and sources lie along their dimension in name order, each as wide as its
share of the bytes, so the widest dimension is the one that tells most apart.  A text
has one place along every dimension, whatever language or source its copies name.
Along a dimension, documents are ordered by that place, then by their text's hash,
then by a hash of their id.  Copies of a text therefore stay together unless they
weigh too much for an even split; only then are they divided.
A null text has no bytes; every document also counts one byte of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_ops.operators.joins import spread
from retail_ops.operators.ranking import running_total

# A key along a dimension: 12 bits of value, 26 of the text's checksum, 24 of the id's hash.
VALUE_BITS, TEXT_BITS, ID_BITS = 12, 26, 24
KEY_BITS = VALUE_BITS + TEXT_BITS + ID_BITS
# Bits below the histogram bins of each pass: first values, then texts, then single documents.
PASSES = (50, 37, 24, 12, 0)
# A cut may miss the median by this share of the node's bytes, or by the second share to keep copies together.
TOLERANCE, COPY_TOLERANCE = 0.0005, 0.01
SLOT_GROUP = 4096


def _bits(hashed: Column, bits: int) -> Column:
    return F.pmod(hashed, F.lit(1 << bits))


def _metadata(docs: DataFrame) -> DataFrame:
    """Size, checksum and place along each dimension of every document; copies of a text have the same places."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("bigint") + 1
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"), F.lower("lang").alias("lang"), F.lower("source").alias("source"))
    texts = rows.groupBy(F.col("text_hash").alias("hash")).agg(
        F.sum("size").alias("weight"), F.min("size").alias("length"), F.min("lang").alias("lang"), F.min("source").alias("source")).checkpoint()
    levels = 1 << VALUE_BITS
    length = F.least(F.floor(F.log2("length") * (levels / 32)), F.lit(levels - 1)).cast("bigint")
    placed = texts.withColumn("dim_0", length)
    for number, name in enumerate(("lang", "source"), 1):
        placed = placed.join(_places(texts, name).select(F.col(name).alias("of"), F.col("place").alias(f"dim_{number}")),
                             F.col(name).eqNullSafe(F.col("of"))).drop("of")
    return rows.join(placed.select("hash", "dim_0", "dim_1", "dim_2"), (F.col("text_hash") == F.col("hash"))
                     & (spread("text_hash") == spread("hash"))).select("doc_id", "size", "text_crc32", "text_hash", "dim_0", "dim_1", "dim_2")


def _places(texts: DataFrame, name: str) -> DataFrame:
    """The place of each value of a column: the share of the bytes that belong to values before it in name order."""
    totals = texts.groupBy(name).agg(F.sum("weight").alias("weight"))
    total = texts.agg(F.sum("weight")).first()[0] or 1
    before = running_total(totals, [], [F.col(name)], F.col("weight"), "before")
    return before.select(name, F.floor(F.col("before") * (((1 << VALUE_BITS) - 1) / total)).cast("bigint").alias("place"))


def _key(dimension: Column) -> Column:
    """The place of a document along its node's chosen dimension."""
    value = F.when(dimension == 0, F.col("dim_0")).when(dimension == 1, F.col("dim_1")).otherwise(F.col("dim_2"))
    place = F.shiftleft(value, TEXT_BITS) + _bits(F.col("text_hash"), TEXT_BITS)
    return F.shiftleft(place, ID_BITS) + _bits(F.xxhash64("doc_id"), ID_BITS)


def _lookup(values: dict[int, int]) -> Column:
    """A literal map of the level's nodes (at most one per shard)."""
    return F.create_map(*(F.lit(x).cast("bigint") for pair in values.items() for x in pair))


def _cuts(placed: DataFrame, goals: dict[int, float], weights: dict[int, int]) -> dict[int, int]:
    """For each node, the key below which lies its goal's share of the bytes."""
    low, below = dict.fromkeys(goals, 0), dict.fromkeys(goals, 0)
    open_nodes, above = set(goals), KEY_BITS
    for width in PASSES:
        if not open_nodes:
            break
        span, above = 1 << (above - width), width
        inside = placed.where(F.col("node").isin([*open_nodes]))
        at = F.shiftright(F.col("key") - _lookup({n: low[n] for n in open_nodes})[F.col("node")], width)
        bins = inside.select("node", "size", at.alias("bin")).where((F.col("bin") >= 0) & (F.col("bin") < span))
        found: dict[int, list[tuple[int, int]]] = {}
        for node, number, size in bins.groupBy("node", "bin").agg(F.sum("size")).collect():
            found.setdefault(node, []).append((number, size))
        for node in [*open_nodes]:
            goal = goals[node] * weights[node]
            for number, size in sorted(found.get(node, [])):
                if below[node] + size >= goal:
                    low[node] += number << width
                    share = COPY_TOLERANCE if width <= ID_BITS else TOLERANCE
                    if size <= share * weights[node] or not width:
                        if goal - below[node] > size / 2:
                            low[node] += 1 << width
                        open_nodes.discard(node)
                    break
                below[node] += size
            else:
                open_nodes.discard(node)
    return low


def kd_tree_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into a shard: doc_id, size, text_crc32, shard, slot.

    ``slot`` numbers the documents of a shard without gaps from 0.  The metadata
    is written once to the checkpoint folder, and every pass over the tree reads
    only that.
    """
    meta = _metadata(docs).checkpoint()
    placed = meta.withColumn("node", F.lit(0).cast("bigint"))
    leaves = {0: (0, shards)}  # node: its first shard and how many it holds
    while any(count > 1 for _, count in leaves.values()):
        extent = {r["node"]: r for r in placed.groupBy("node").agg(
            F.sum("size").alias("bytes"), *(
                (F.max(f"dim_{k}") - F.min(f"dim_{k}")).alias(f"wide_{k}") for k in range(3))).collect()}
        split = {n: c for n, (_, c) in leaves.items() if c > 1 and n in extent}
        if not split:
            break
        widest = {n: max(range(3), key=lambda k: (extent[n][f"wide_{k}"] or 0, -k)) for n in split}
        keyed = placed.withColumn("key", _key(_lookup(widest)[F.col("node")]))
        cuts = _cuts(keyed, {n: (c // 2) / c for n, c in split.items()}, {n: extent[n]["bytes"] for n in split})
        side = F.when(F.col("key") < _lookup(cuts)[F.col("node")], 1).otherwise(2)
        placed = keyed.withColumn("node", F.when(
            F.col("node").isin([*split]), 2 * F.col("node") + side).otherwise(F.col("node"))).drop("key")
        for n, count in split.items():
            first, _ = leaves.pop(n)
            leaves |= {2 * n + 1: (first, count // 2), 2 * n + 2: (first + count // 2, count - count // 2)}
        leaves = {n: v for n, v in leaves.items() if v[1] == 1 or n > max(split)}
    shard = _lookup({n: first for n, (first, _) in leaves.items()})[F.col("node")].cast("int")
    return _numbered(placed.select("doc_id", "size", "text_crc32", shard.alias("shard")), meta.count())


def _numbered(placed: DataFrame, rows: int) -> DataFrame:
    """Number each shard's documents in groups of bounded size, from the groups' running counts."""
    groups = placed.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(rows // SLOT_GROUP + 1)))
    counts = groups.groupBy("shard", "group").count()
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "group").orderBy("doc_id", "text_crc32"))
    return (groups.withColumn("within", within).join(starts, ["shard", "group"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))
