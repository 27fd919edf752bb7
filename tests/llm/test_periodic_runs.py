"""Runs of repeated words against a search of every period in plain Python."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from retail_ops.llm import periodic_runs, queries


def _runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        same = [i + q < len(words) and words[i] == words[i + q] for i in range(len(words))]
        start = 0
        while start < len(words):
            end = start
            while same[end]:
                end += 1
            length = end - start + q
            whole = words[start:start + length]
            if end > start and length >= max(6, 4 * q) and all(whole[r:] != whole[:-r] for r in range(1, q)):
                found.add((start, length, q))
            start = end + 1
    return sorted(found)


def _collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


# Made up for the test: texts stuck in loops, with odd spaces, cases and signs.
def _texts():
    rng = np.random.default_rng(3)
    texts = [None, "", " \n\t ", "a", "a " * 6, "a " * 5, "A a " * 5, "x\x0by\x0cx y\rx y x y", "é " * 3 + "É " * 7, "b" * 30_000 + " a" * 9]
    for k in range(300):
        words = [f"w{i}" for i in rng.integers(0, rng.integers(1, 5), rng.integers(1, 70))]
        if k % 2:
            start, period = int(rng.integers(0, len(words))), int(rng.integers(1, 12))
            words[start:] = [words[start + i % period] if start + i % period < len(words) else "end" for i in range(len(words) - start)]
        texts.append("  ".join(words))
    return [*texts, "the same again " * 5000, *texts[-3:]]


def test_runs_and_collapsed_texts_equal_those_of_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i % 310 if i else None, t) for i, t in enumerate(texts)], "doc_id int, text string").withColumn("runs", F.lit(0))
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 15_000, 3)] if len(words) > 1000 else _runs(words)
        expected.append((i % 310 if i else None, runs, _collapsed(words, runs)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs.repartition(4)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    digests = {tuple(r) for r in queries.repeated_runs(docs).collect()}
    for doc_id, runs, collapsed in expected:
        length, start, period = max(((n, -s, -q) for s, n, q in runs), default=(None, None, None))
        best = (-start, length, -period, 1000 * length // -period) if runs else (None,) * 4
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert (doc_id, len(runs), *best, *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, collapsed))) in digests


def test_an_empty_table_has_no_runs(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert periodic_runs.collapse_runs(docs).collect() == queries.repeated_runs(docs).collect() == []
