"""Benchmark decontamination: find test items inside training texts.

The test items form an inverted index with BM25 weights, in segments of items of similar length.  Every training text is
cut into overlapping passages of twice the longest item's length, so each copy
of an item lies whole in one passage.  Each passage is a query to every segment
whose largest weights could lift it to ``min_score``; there, block-max WAND returns
all items whose score reaches it.  An item's weights are
scaled so that a passage holding the whole item scores about 1.  A match counts when a
window of the passage, twice as long as the item, also covers the item's question
and its answer word by word.

Words are runs of letters and digits, in lower case.  An item's answer is what
follows ``Answer:`` or else its last sentence; an item of one sentence has only
a question.  Items without words match nothing, and so do null and empty texts.
Repeated items are reported under each of their ids.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ops.llm import hashing
from retail_ops.session import small_batches

K1, B = 1.2, 0.75
POSTING_BLOCK = 32
SEGMENT_ITEMS, MOST_SEGMENTS = 12, 64
MIN_SCORE = 0.6
MIN_QUESTION, MIN_ANSWER = 0.8, 0.5
# Items per index; more items are searched in several passes, so an index has a bounded size.
ITEMS_PER_INDEX = 50_000

FOUND = "item_id {item}, score double, question_overlap double, answer_overlap double"


def split_item(text: str) -> tuple[str, str]:
    """An item's question and answer."""
    marked = re.split(r"\banswer\s*:", text, maxsplit=1, flags=re.IGNORECASE)
    if len(marked) == 2:
        return marked[0], marked[1]
    sentences = re.split(r"(?<=[.?!\n])\s+(?=\S)", text.strip())
    return (" ".join(sentences[:-1]), sentences[-1]) if len(sentences) > 1 else (text, "")


def _terms(texts: list[str]) -> list[list[int]]:
    found = hashing.words(pc.utf8_lower(pa.array(texts, pa.large_string())), hashing.NOT_ALPHANUMERIC)
    return [found.hashes[a:b].tolist() for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]


# A term's items in ascending order, their weights, and the largest weight of each block.
Postings = tuple[list[int], list[float], list[float]]


@dataclass(frozen=True)
class ItemIndex:
    """``segments``: the postings of each segment by term number; ``bounds``: the largest weight by segment and term."""

    ids: list
    questions: list[Counter]
    answers: list[Counter]
    terms: np.ndarray
    segments: list[dict[int, Postings]]
    bounds: np.ndarray
    passage: int


@dataclass(frozen=True)
class Statistics:
    """Figures of all items with words: how many, their mean and largest length, and how many hold each term (ascending)."""

    items: int
    mean: float
    longest: int
    terms: np.ndarray
    holding: np.ndarray


def _held_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct terms, and one row without a term that has its length."""
    for batch in batches:
        for text in batch.column("text").to_pylist():
            question, answer = _terms(list(split_item(text or "")))
            if length := len(question) + len(answer):
                terms = np.unique(np.array(question + answer, np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([None, *terms.tolist()], pa.int64()), pa.array([length] + [0] * len(terms), pa.int64())],
                                                 ["term", "length"])


def item_statistics(items: DataFrame) -> Statistics:
    """The figures by which every index weighs its words, so that weights don't depend on how items are dealt."""
    found = (items.select("text").mapInArrow(_held_terms, "term bigint, length bigint").groupBy("term")
             .agg(F.count("*").alias("n"), F.sum("length").alias("total"), F.max("length").alias("longest")).toArrow())
    whole = found.filter(pc.is_null(found.column("term"))).to_pylist()
    found = found.filter(pc.is_valid(found.column("term")))
    terms, holding = np.asarray(found.column("term")).astype(np.int64).view(np.uint64), np.asarray(found.column("n"))
    order = np.argsort(terms)
    n, total, longest = (whole[0]["n"], whole[0]["total"], whole[0]["longest"]) if whole else (0, 0, 0)
    return Statistics(n, total / max(n, 1), longest, terms[order], holding[order])


def build_index(items: list[tuple[object, str]], statistics: Statistics) -> ItemIndex | None:
    """Index (id, text) pairs, some or all of those that ``statistics`` describes; None when no item has words."""
    parts = [split_item(text or "") for _, text in items]
    questions, answers = _terms([q for q, _ in parts]), _terms([a for _, a in parts])
    kept = sorted((i for i in range(len(items)) if questions[i] or answers[i]), key=lambda i: len(questions[i]) + len(answers[i]))
    if not kept:
        return None
    counts = [Counter(questions[i] + answers[i]) for i in kept]
    lengths = [c.total() for c in counts]
    terms = np.array(sorted({t for c in counts for t in c}), np.uint64)
    numbers = {t: k for k, t in enumerate(terms.tolist())}
    holding = dict(zip(numbers, statistics.holding[np.searchsorted(statistics.terms, terms)].tolist(), strict=True))
    per_segment = max(SEGMENT_ITEMS, -(-len(kept) // MOST_SEGMENTS))
    lists: list[dict[int, list[tuple[int, float]]]] = [defaultdict(list) for _ in range(0, len(kept), per_segment)]
    for i, (count, length) in enumerate(zip(counts, lengths, strict=True)):
        weights = {t: math.log(1 + (statistics.items - holding[t] + 0.5) / (holding[t] + 0.5))
                   * n * (K1 + 1) / (n + K1 * (1 - B + B * length / statistics.mean)) for t, n in count.items()}
        whole = sum(weights.values())
        for t, w in weights.items():
            lists[i // per_segment][numbers[t]].append((i, w / whole))
    segments, bounds = [], np.zeros((len(lists), len(numbers)))
    for k, found in enumerate(lists):
        segments.append({})
        for t, rows in found.items():
            weights = [w for _, w in rows]
            segments[k][t] = ([i for i, _ in rows], weights,
                              [max(weights[a:a + POSTING_BLOCK]) for a in range(0, len(rows), POSTING_BLOCK)])
            bounds[k, t] = max(weights)
    return ItemIndex([items[i][0] for i in kept], [Counter(questions[i]) for i in kept], [Counter(answers[i]) for i in kept],
                     terms, segments, bounds, 2 * statistics.longest)


def wand(segment: dict[int, Postings], query: list[int], threshold: float) -> list[tuple[int, float]]:
    """All items of a segment whose summed weights over the query's terms reach ``threshold``.

    Lists stay sorted by their current item.  The pivot is the first item that the
    lists' largest weights could lift to the threshold; items before it are never
    scored, and if the pivot's own blocks fall short, their rest is skipped too.
    """
    cursors = [[segment[t], 0, max(segment[t][2])] for t in query if t in segment]
    out, slack = [], threshold - 1e-9
    while cursors:
        cursors.sort(key=lambda c: c[0][0][c[1]])
        reach, pivot = 0.0, None
        for k, (_, _, bound) in enumerate(cursors):
            reach += bound
            if reach >= slack:
                pivot = k
                break
        if pivot is None:
            break
        item = cursors[pivot][0][0][cursors[pivot][1]]
        while pivot + 1 < len(cursors) and cursors[pivot + 1][0][0][cursors[pivot + 1][1]] == item:
            pivot += 1
        reach, skip_to = 0.0, math.inf
        for (items, _, blocks), at, _ in cursors[:pivot + 1]:
            at = bisect_left(items, item, at)
            if at < len(items):
                reach += blocks[at // POSTING_BLOCK]
                last = min((at // POSTING_BLOCK + 1) * POSTING_BLOCK, len(items)) - 1
                skip_to = min(skip_to, items[last] + 1)
        if reach < slack:
            if pivot + 1 < len(cursors):
                skip_to = min(skip_to, cursors[pivot + 1][0][0][cursors[pivot + 1][1]])
            target = max(skip_to, item + 1)
        else:
            score = 0.0
            for (items, weights, _), at, _ in cursors[:pivot + 1]:
                at = bisect_left(items, item, at)
                if at < len(items) and items[at] == item:
                    score += weights[at]
            if score >= slack:
                out.append((item, score))
            target = item + 1
        for c in cursors[:pivot + 1]:
            c[1] = bisect_left(c[0][0], target, c[1])
        cursors = [c for c in cursors if c[1] < len(c[0][0])]
    return out


def _overlap(part: Counter, passage: Counter) -> float:
    """The share of the part's words that the passage covers; 1 for a part without words."""
    return sum(min(n, passage[t]) for t, n in part.items()) / part.total() if part else 1.0


def _covered(question: Counter, answer: Counter, words: list[int]) -> tuple[float, float] | None:
    """Question and answer overlap in the window that covers the item best, or None if no window covers enough of both."""
    length, found = question.total() + answer.total(), []
    for start in range(0, max(len(words) - 2 * length, 0) + max(length // 2, 1), max(length // 2, 1)):
        held = Counter(words[start:start + 2 * length])
        q, a = _overlap(question, held), _overlap(answer, held)
        if q >= MIN_QUESTION and a >= MIN_ANSWER:
            found.append((q, a))
    return max(found, default=None)


def search(index: ItemIndex, texts: pa.Array, min_score: float) -> list[tuple[int, object, float, float, float]]:
    """(text position, item id, score, question overlap, answer overlap) of every verified match, best passage each."""
    found = hashing.words(pc.utf8_lower(texts), hashing.NOT_ALPHANUMERIC)
    step, terms = index.passage // 2, index.terms
    possible = np.zeros(1 << 16, bool)
    possible[terms >> np.uint64(48)] = True
    at = np.flatnonzero(possible[found.hashes >> np.uint64(48)])
    term = np.minimum(np.searchsorted(terms, found.hashes[at]), len(terms) - 1)
    known = terms[term] == found.hashes[at]
    at, term = at[known], term[known]
    # half-passages are numbered through all texts; each text begins a new one and leaves one empty after it
    halves = -(-found.counts // step) + 1
    first = np.concatenate([[0], np.cumsum(halves)])
    text = np.searchsorted(found.offsets, at, "right") - 1
    half = first[text] + (at - found.offsets[text]) // step
    distinct = np.unique(np.concatenate([half, half - 1]) * len(terms) + np.concatenate([term, term]))
    distinct = distinct[distinct >= 0]
    of_passage, held_term = np.divmod(distinct, len(terms))
    queries = [(passage, segment) for segment, bounds in enumerate(index.bounds)
               for passage in np.flatnonzero(np.bincount(of_passage, bounds[held_term], first[-1]) >= min_score - 1e-9)]
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for passage, segment in queries:
        a, b = np.searchsorted(of_passage, [passage, passage + 1])
        hits = wand(index.segments[segment], held_term[a:b].tolist(), min_score)
        if not hits:
            continue
        i = int(np.searchsorted(first, passage, "right")) - 1
        begin = found.offsets[i] + (passage - first[i]) * step
        words = found.hashes[max(begin, found.offsets[i]):min(begin + 2 * step, found.offsets[i + 1])].tolist()
        held = Counter(words)
        for item, score in hits:
            question, answer = index.questions[item], index.answers[item]
            # what the whole passage does not cover, no window of it does
            if _overlap(question, held) >= MIN_QUESTION and _overlap(answer, held) >= MIN_ANSWER and (covered := _covered(question, answer, words)):
                best[i, item] = max(best.get((i, item), (0.0, 0.0, 0.0)), (score, *covered))
    return [(i, index.ids[item], *figures) for (i, item), figures in sorted(best.items())]


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items, each of at most ``ITEMS_PER_INDEX``."""
    statistics = item_statistics(items)
    rows: list[tuple[object, str]] = []
    for row in items.select("item_id", "text").toLocalIterator():
        rows.append((row[0], row[1]))
        if len(rows) == ITEMS_PER_INDEX:
            yield build_index(rows, statistics)
            rows = []
    if rows:
        yield build_index(rows, statistics)


def find_items(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id, score, question_overlap, answer_overlap."""
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              + FOUND.format(item=items.schema["item_id"].dataType.simpleString()))

    def searcher(index: ItemIndex | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in hashing.slices(batch) if index else ():
                    rows = search(index, part.column("text"), min_score)
                    ids = part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array([r[k] for r in rows], None if rows else t) for k, t in
                                ((1, pa.int64()), (2, pa.float64()), (3, pa.float64()), (4, pa.float64())))],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return run

    small_batches(docs.sparkSession)
    texts, found = docs.select("doc_id", "text"), None
    for index in _indexes(items):
        part = texts.mapInArrow(searcher(index), schema)
        found = part if found is None else found.unionByName(part)
    return texts.mapInArrow(searcher(None), schema) if found is None else found


def drop_contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no test item is found."""
    def cleaner(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in hashing.slices(batch):
                    clean = np.ones(part.num_rows, bool)
                    clean[[r[0] for r in search(index, part.column("text"), min_score)]] = False
                    yield part.filter(pa.array(clean))

        return run

    small_batches(docs.sparkSession)
    for index in _indexes(items):
        docs = docs.mapInArrow(cleaner(index), docs.schema) if index else docs
    return docs
