"""Pattern matches with their places in a text, as built-in column expressions.

A span is a struct of ``kind``, ``start``, ``end`` (code points, end exclusive)
and ``value``.  Patterns may not match the empty string.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def find(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost non-overlapping matches of ``pattern``; those for whose text ``keep`` fails are left out.

    The matches and the pieces between them alternate, so a running sum of
    their lengths gives every match its place.
    """
    matches, pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        kept = F.lit(True) if keep is None else F.coalesce(keep(pair["value"]), F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(so_far["spans"], F.array(span.cast(SPAN))))
                        .otherwise(so_far["spans"]).alias("spans"))

    # the last piece has no match after it
    pairs = F.zip_with(matches, F.slice(pieces, 1, F.greatest(F.size(matches), F.lit(1))),
                       lambda value, piece: F.struct(value.alias("value"), piece.alias("piece")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda done: done["spans"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def digits(value: Column) -> Column:
    """The digits of a text, in order."""
    return F.regexp_replace(value, "[^0-9]", "")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, in the order given, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def by_start(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans ordered by start, then by the place of their kind in ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), F.array_position(order, s["kind"]).alias("b"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; where spans overlap, the first one counts."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, s: Column) -> Column:
        put = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        skip = s["start"] < done["at"]
        return F.struct(F.when(skip, done["out"]).otherwise(put).alias("out"),
                        F.greatest(done["at"], s["end"]).alias("at"))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)
