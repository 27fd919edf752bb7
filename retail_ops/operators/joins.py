"""Joins that stay fast when one key holds a large share of the rows, or when few rows are asked for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(key: str, instead: str | None = None) -> Column:
    """A second join key derived from ``key``, to be compared on both sides.

    A side that comes straight from an aggregate is already partitioned by its
    key, and adaptive execution then cannot split the other side's hot keys.  The
    second key makes Spark deal out both sides for the join alone, so it can.
    Rows whose ``key`` is null match nothing; with ``instead``, they are dealt out
    by that column and do not pile up in one task.
    """
    hashed = F.xxhash64(key)
    return hashed if instead is None else F.when(F.col(key).isNull(), F.xxhash64(instead)).otherwise(hashed)


# Bits of a key set; its table has at most 2 ** (KEY_SET_BITS - 6) rows of two numbers.
KEY_SET_BITS = 26


def keep_listed(rows: DataFrame, columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``columns`` don't occur in ``keys``, without a shuffle of ``rows``.

    ``keys`` has the same number of columns of the same types.  Each key sets one bit,
    chosen by its hash, of a bitmap of fixed size; the bitmap is small enough to
    broadcast however many keys there are.  Every listed row stays.  A few others
    share a listed key's bit and stay too, so a join on the keys has to follow.
    """
    place = lambda names: F.pmod(F.xxhash64(*names), F.lit(1 << KEY_SET_BITS))
    word, bit = lambda at: F.shiftright(at, 6), lambda at: F.pmod(at, F.lit(64)).cast("int")
    key = place([keys[c] for c in keys.columns])
    words = keys.select(word(key).alias("_word"), bit(key).alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    at = place([rows[c] for c in columns])
    listed = (word(at) == words["_word"]) & (F.getbit(words["_bits"], bit(at)) == 1)
    return rows.join(F.broadcast(words), listed, "left_semi")
