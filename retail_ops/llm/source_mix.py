"""A mix of sources in given proportions, drawn document by document.

Each source has a target in words.  Its documents are taken whole, each as many times
as the target holds the source's size; the fraction that remains is a document's
chance of being taken once more.  The cube method settles these chances.  It moves
the chances of three documents at a time, along the one direction that changes
neither the expected number of documents nor the expected number of words, until one
of them reaches 0 or 1.  Every source is dealt into blocks of bounded size that are
settled independently; the few documents that a block leaves open meet those of other
blocks in the next round.  A source that fits one block is landed: what is left open is
rounded, and documents are exchanged while that brings the words taken nearer to the
target.

All draws are seeded by the documents' own hashes, so a rerun takes the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ops.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
# Documents settled together, and how near to 0 or 1 a chance counts as settled.
BLOCK_ROWS, CLOSE = 8192, 1e-9
# Every so-many-th document of a block stays open for later rounds, so that the landing has documents to exchange.
KEPT_BACK = 64
# Equal rows are told apart in steps of this many, so that no row holds a long list.
COPIES_STEP = 4096


def mix_targets(sizes: DataFrame, most_copies: int) -> DataFrame:
    """Add each source's ``target`` to a table with the columns source_size and weight.

    The sources share the total size by weight.  None gets more than ``most_copies``
    times its own size; what exceeds that is shared among the others by weight, until
    no source is above.
    """
    most = F.col("source_size") * F.lit(float(most_copies))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    share, already = 0.0, -1
    while True:
        full = most <= F.col("weight") * F.lit(share)
        count, words, weight = sizes.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if count == already or not weight:
            return sizes.withColumn("target", F.when(full, most).otherwise(F.col("weight") * F.lit(share)))
        share, already = (total - (words or 0.0)) / weight, count


def settle(size: np.ndarray, chance: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Chances after the flight of the cube method: all but two at most are 0 or 1, and both totals are kept."""
    sizes, chances = size.astype(float).tolist(), chance.tolist()
    held: list[int] = []
    for new, draw in enumerate(draws.tolist()):
        if not CLOSE < chances[new] < 1 - CLOSE:
            continue
        held.append(new)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - chances[i] if m > 0 else chances[i]) / abs(m) for i, m in zip(held, move, strict=True) if m)
        down = min((chances[i] if m > 0 else 1 - chances[i]) / abs(m) for i, m in zip(held, move, strict=True) if m)
        step = up if draw * (up + down) < down else -down
        for i, m in zip(held, move, strict=True):
            chances[i] += step * m
        held = [i for i in held if CLOSE < chances[i] < 1 - CLOSE]
    settled = np.array(chances)
    return np.where(settled <= CLOSE, 0.0, np.where(settled >= 1 - CLOSE, 1.0, settled))


def _exchange(size: np.ndarray, taken: np.ndarray, missing: float) -> tuple[float, list[int]]:
    """The one or two documents whose change from taken to not taken, or back, leaves the fewest words missing."""
    change = np.append(np.where(taken > 0, -size, size), 0)  # the last entry changes nothing
    order = np.argsort(change, kind="stable")
    place = np.searchsorted(change[order], missing - change)
    pairs = [(np.arange(len(change)), order[np.clip(place + k, 0, len(order) - 1)]) for k in (-1, 0)]
    one, other = np.concatenate(pairs, axis=1)
    left = np.where(one == other, np.inf, np.abs(missing - change[one] - change[other]))
    best = int(np.argmin(left))
    return float(left[best]), [i for i in (one[best], other[best]) if i < len(taken)]


def land(size: np.ndarray, chance: np.ndarray, words: float) -> np.ndarray:
    """Round what is open, then exchange documents while that brings the total nearer to ``words``."""
    taken = np.round(chance)
    while True:
        missing = words - float(taken @ size)
        left, exchanged = _exchange(size, taken, missing)
        if left >= abs(missing) - CLOSE:
            return taken
        taken[exchanged] = 1 - taken[exchanged]


def _settle_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("key", "ascending")])
    size, chance, key = (np.asarray(block.column(c)) for c in ("size", "chance", "key"))
    last = block.column("last")[0].as_py()
    now = np.full(len(key), True) if last else np.arange(len(key)) % KEPT_BACK > 0
    settled = chance.copy()
    settled[now] = settle(size[now], chance[now], np.random.default_rng(key.view(np.uint64)[:1]).random(now.sum()))
    if last:
        settled = land(size, settled, float(chance @ size))
    return block.drop_columns(["block", "last"]).set_column(block.column_names.index("chance"), "chance", pa.array(settled))


def _numbered_documents(docs: DataFrame) -> DataFrame:
    """source, doc_id, size in words and a key of each row; equal rows get different keys."""
    rows = docs.select("source", "doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
                       F.xxhash64("text").alias("text_hash")).groupBy("source", "doc_id", "size", "text_hash").count()
    many = F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / COPIES_STEP)))
    few = F.explode(F.sequence(F.lit(0), F.least(F.lit(COPIES_STEP), F.col("count") - F.col("many") * COPIES_STEP) - 1))
    return (rows.withColumn("many", many).withColumn("few", few)
            .select("source", "doc_id", "size", F.xxhash64("doc_id", "text_hash", "many", "few").alias("key")))


def mix_sources(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], most_copies: int = 3) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken.

    ``weigh`` gets a table of source and source_size (null is a source like any other)
    and returns it with a positive ``weight`` for each source.  Sizes count words; a
    null text has none, and of an empty document nothing is taken.  ``taken`` is a
    multiple of the document's size, at most ``most_copies`` times it.  Each row counts
    as a document of its own, also when ids repeat or are missing.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "source_mix")
    _numbered_documents(docs).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    sources = mix_targets(weigh(stored.groupBy("source").agg(F.sum("size").alias("source_size"))), most_copies)
    sources.withColumn("source_no", F.xxhash64(F.col("source").isNull(), "source")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = (stored.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select("source_no", "key", "doc_id", "size", F.floor(times).alias("copies"), (times - F.floor(times)).alias("chance")))
    taken = _settled(spark, units, folder)
    return taken.join(sources, "source_no").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("copies") + F.col("chance").cast("bigint"))).alias("taken"))


def _settled(spark: SparkSession, units: DataFrame, folder: str) -> DataFrame:
    """All units with a chance of 0 or 1, round by round until none is open."""
    is_open = (F.col("chance") > CLOSE) & (F.col("chance") < 1 - CLOSE)
    done, left, number = units.where(~is_open).withColumn("chance", F.round("chance")), units.where(is_open), 0
    schema = units.schema
    while not left.isEmpty():
        blocks = left.groupBy("source_no").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        dealt = (left.join(blocks, "source_no")
                 .withColumn("block", F.struct("source_no", F.pmod(F.xxhash64("key", F.lit(number)), F.col("blocks"))))
                 .select(*units.columns, "block", (F.col("blocks") == 1).alias("last")))
        # one column holds both parts of the key, so that a large source is dealt out anew by block
        dealt.groupBy("block").applyInArrow(_settle_block, schema).write.parquet(f"{folder}/round-{number}")
        settled = spark.read.parquet(f"{folder}/round-{number}")
        done, left, number = done.unionByName(settled.where(~is_open)), settled.where(is_open), number + 1
    return done
