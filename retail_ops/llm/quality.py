"""Quality classifier: learned subword embeddings, averaged per document.

Every word and every run of three and four bytes of a text is hashed to one of
``BUCKETS`` learned vectors.  A document is the mean of its vectors; a softmax
over two outputs turns that mean into the probability of label 1.  Training is
minibatch stochastic gradient descent in numpy, in one task, on a sample of at
most ``max_labelled`` labelled documents.  Scoring covers whole texts: since
the output is linear in the mean, each vector is first reduced to its share of
the output, and a text's score is the mean of those shares.

Rows whose text is null or empty get the score of the bias alone.  Labels other
than 0 and 1 are ignored.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ops.llm import hashing
from retail_ops.session import small_batches

BITS = 16
BUCKETS = 1 << BITS
DIMENSIONS = 8
EPOCHS = 12
BATCH = 32
LEARNING_RATE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """``vectors``: one row per bucket; ``output``: its two columns are the weights of labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def shares(self) -> np.ndarray:
        """What each bucket adds to the log-odds of label 1."""
        return self.vectors.astype(np.float64) @ (self.output[:, 1] - self.output[:, 0])

    def log_odds(self) -> float:
        return float(self.bias[1] - self.bias[0])


def _buckets(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words, 3-byte and 4-byte runs: the buckets, and where each text's begin and end."""
    found = hashing.words(texts)
    out = [((found.hashes >> np.uint64(64 - BITS)).astype(np.int64), found.offsets[:-1], found.offsets[1:])]
    data, offsets = hashing.text_bytes(texts)
    code = np.zeros(max(len(data) - 1, 0), np.uint32)
    code[:] = data[:-1].astype(np.uint32) | data[1:].astype(np.uint32) << np.uint32(8) if len(code) else 0
    for size in (3, 4):
        n = max(len(data) - size + 1, 0)
        run = code[:n] | data[size - 1:size - 1 + n].astype(np.uint32) << np.uint32(16)
        if size == 4:
            run = code[:n] | code[2:2 + n] << np.uint32(16)
        run = (run ^ run >> np.uint32(15)) * np.uint32(0x85EBCA6B if size == 3 else 0xC2B2AE35)
        starts = np.minimum(offsets[:-1], n)
        out.append(((run >> np.uint32(32 - BITS)).astype(np.int64), starts, np.clip(offsets[1:] - size + 1, starts, n)))
    return out


def scores(texts: pa.Array, shares: np.ndarray, log_odds: float) -> np.ndarray:
    """Probability of label 1 for each text."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for buckets, starts, ends in _buckets(texts):
        running = np.concatenate([[0.0], np.cumsum(shares[buckets])])
        total += running[ends] - running[starts]
        count += ends - starts
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + log_odds, -500, 500)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its distinct buckets and their shares of the text."""
    for batch in batches:
        rows = []
        for i, label in enumerate(batch.column("label").to_pylist()):
            kinds = _buckets(batch.column("text").slice(i, 1))
            counts = np.bincount(np.concatenate([b[s[0]:e[0]] for b, s, e in kinds]), minlength=BUCKETS)
            used = np.flatnonzero(counts)
            rows.append((label, used.astype(np.int32), (counts[used] / max(counts.sum(), 1)).astype(np.float32)))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
            (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32())))], ["label", "buckets", "shares"])


def _train(table: pa.Table) -> pa.Table:
    """Fit the vectors and the output to the labelled rows by stochastic gradient descent (Adagrad steps)."""
    rng = np.random.default_rng(7)
    labels = table.column("label").to_numpy()
    rows = sorted(zip(labels, table.column("buckets").to_numpy(), table.column("shares").to_numpy(), strict=True),
                  key=lambda r: (r[0], len(r[1]), r[1].tolist()[:50], r[2].tolist()[:50]))
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.log(np.bincount(labels, minlength=2) + 1.0)
    seen = [np.full_like(x, 1e-8) for x in (vectors, output, bias)]
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            part = [rows[i] for i in order[at:at + BATCH]]
            row = np.repeat(np.arange(len(part)), [len(r[1]) for r in part])
            bucket, share = np.concatenate([r[1] for r in part]), np.concatenate([r[2] for r in part])
            hidden = np.stack([np.bincount(row, share * vectors[bucket, k], len(part)) for k in range(DIMENSIONS)], 1)
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(part)), [r[0] for r in part]] -= 1
            back = error @ output.T
            steps = (np.stack([np.bincount(bucket, share * back[row, k], BUCKETS) for k in range(DIMENSIONS)], 1),
                     hidden.T @ error, error.sum(0))
            for value, step, squares in zip((vectors, output, bias), steps, seen, strict=True):
                squares += step * step
                value -= LEARNING_RATE * step / np.sqrt(squares)
    return pa.table({k: pa.array([v.ravel().astype(np.float32)], pa.list_(pa.float32()))
                     for k, v in (("vectors", vectors), ("output", output), ("bias", bias))})


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None,
        max_labelled: int = 4000) -> QualityModel:
    """Learn from at most ``max_labelled`` labelled documents, drawn by the hash of their id.

    ``usable`` is a condition on ``doc_id`` that rows must meet to be learned
    from.  The sample's ids are bounded by ``max_labelled``, so they are
    broadcast to the scan of the texts.  Without any labelled text the model
    gives every document 0.5.
    """
    small_batches(docs.sparkSession)
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & (F.lit(True) if usable is None else usable))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    features = texts.mapInArrow(_features, "label int, buckets array<int>, shares array<float>")
    fitted = features.groupBy().applyInArrow(
        _train, "vectors array<float>, output array<float>, bias array<float>").toPandas()
    if fitted.empty:
        return QualityModel(np.zeros((BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, 2)), np.zeros(2))
    v, o, b = (np.array(fitted[k][0], np.float32) for k in ("vectors", "output", "bias"))
    return QualityModel(v.reshape(BUCKETS, DIMENSIONS), o.reshape(DIMENSIONS, 2), b)


def _scorer(model: QualityModel, make: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]):
    shares, log_odds = model.shares(), model.log_odds()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch):
                yield make(part, scores(part.column("text"), shares, log_odds))

    return run


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every document."""
    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _scorer(model, lambda part, s: pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(s)], ["doc_id", "score"])),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score reaches ``threshold``."""
    small_batches(docs.sparkSession)
    return docs.mapInArrow(_scorer(model, lambda part, s: part.filter(pa.array(s >= threshold))), docs.schema)
