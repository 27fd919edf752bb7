"""Ranked search against scoring every document in plain Python."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from retail_ops.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs, items, k):
    held = [(i, _terms(text)) for i, text in docs]
    n, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n // max(total, 1)
            score = sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, r in _terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k])]
    return sorted(rows, key=repr)


def _got(docs, items, k):
    return sorted((tuple(r) for r in ranked_search.rank_documents(docs, items, k).collect()), key=repr)


def test_ranks_equal_those_of_scoring_every_document(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x1", "1"]
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=share / share.sum()))
    docs = [(i, text(rng.integers(1, 40))) for i in range(400)] + [(7, "w59 W59, w58"), (7, "w59 W59, w58"), (None, "w59 w59 w58"), (None, None), (401, ""), (402, " -- ")]
    docs.append((403, "w3 w4 " * 20_000))
    items = [(i, text(rng.integers(1, 12))) for i in range(30)] + [(3, "w58 w59 w59"), (None, "w57"), (90, None), (91, "unheard")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit("kept out")).repartition(5)
    queries = spark.createDataFrame(items, "item_id bigint, text string").withColumn("doc_id", F.lit(1))
    whole = _got(table, queries, 5)
    assert whole == _ranked(docs, items, 5)
    monkeypatch.setattr(ranked_search, "PORTION_CHARS", 100)
    assert _got(table, queries, 5) == whole
    assert _got(table.coalesce(1), queries, 500) == _ranked(docs, items, 500)


def test_empty_tables_have_no_ranks(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert _got(docs.limit(0), items, 3) == [] == _got(docs, items.limit(0), 3)
