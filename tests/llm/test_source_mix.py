"""The mix of sources: targets against plain Python, and what each draw has to keep."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_ops.llm import queries, source_mix


def _targets(sizes, weights, most):
    total, capped = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in capped}
        share = (total - sum(capped.values())) / max(sum(rest.values()), 1)
        above = {s: most * sizes[s] for s, w in rest.items() if w * share > most * sizes[s]}
        if not above:
            return capped | {s: w * share for s, w in rest.items()}
        capped |= above


def _documents():
    rng = np.random.default_rng(11)
    shares = [("a", 400), ("B", 90), ("é", 30), (None, 200), ("tiny", 4), ("z", 60)]
    rows = [(s, " ".join(["w"] * int(rng.lognormal(3, 1)))) for s, n in shares for _ in range(n)]
    rows = [(i, s, t) for i, (s, t) in enumerate(rows)]
    rows += [(5, "a", "one two"), (5, "a", "one two"), (5, "a", "three four"), (None, "a", "same")]
    return rows + [(None, "a", "same")] * 40 + [(900, "void", None), (901, "void", " \n"), (902, "a", "word\x0b" * 3000)]


@pytest.mark.parametrize("block_rows", [8192, 16])
def test_every_source_comes_near_its_target(spark, monkeypatch, block_rows):
    monkeypatch.setattr(source_mix, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(source_mix, "COPIES_STEP", 7)
    rows = _documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("size", F.lit("other"))
    weigh = lambda sources: sources.withColumn("weight", F.when(F.col("source") == "tiny", 9).otherwise(1 + F.length(F.coalesce("source", F.lit("")))))
    size_of = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += size_of(text)
    targets = _targets(sizes, {s: 9 if s == "tiny" else 1 + len(s or "") for s in sizes}, 3)
    by_size = {sizes[s]: s for s in sizes}
    got = source_mix.mix_sources(docs, weigh).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, size_of(t)) for i, _, t in rows)
    taken = Counter()
    for r in got:
        source = by_size[r.source_size]
        assert r.target == pytest.approx(targets[source])
        assert r.taken % max(r.size, 1) == 0 and r.taken // max(r.size, 1) - int(r.target / max(r.source_size, 1)) in (0, 1) or r.size == 0 == r.taken
        assert r.taken <= 3 * r.size
        taken[source] += r.taken
    for source, target in targets.items():  # small blocks leave few documents to land with, so the longest may be too much
        assert abs(taken[source] - target) <= (max(2, 0.002 * target) if block_rows > 16 else 3000)
    again = source_mix.mix_sources(docs.repartition(7), weigh).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_the_flight_keeps_both_totals_and_each_chance():
    rng = np.random.default_rng(2)
    size, chance = rng.integers(0, 50, 300), rng.random(300)
    settled = source_mix.settle(size, chance, rng.random(300))
    assert ((settled > 0) & (settled < 1)).sum() <= 2
    assert settled.sum() == pytest.approx(chance.sum()) and settled @ size == pytest.approx(chance @ size)
    few, p = np.array([1, 2, 3, 4, 5, 5, 5]), np.array([0.2, 0.5, 0.7, 0.4, 0.9, 0.1, 0.3])
    mean = np.mean([source_mix.settle(few, p, rng.random(7)) for _ in range(20_000)], axis=0)
    assert np.abs(mean - p).max() < 0.02


def test_empty_tables_have_no_mix(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, text string")
    assert source_mix.mix_sources(docs, queries._weights_in_turn).collect() == []
