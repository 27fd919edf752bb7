"""The best documents for each search text, ranked by an integer form of BM25.

Every task searches its own documents in slices.  It inverts a slice into one
posting list per searched term, and takes each search text's terms one at a time,
rarest first.  A document gets an accumulator when a term meets it, until the
terms still to come cannot lift a new document to the k-th best partial score.
From then on only the documents that have an accumulator are updated, so the
long lists of common words are looked up rather than read.  A task returns its k
best documents for each text, and Spark ranks those of all tasks.

A term is a run of letters and digits; everything outside ASCII counts as a
letter, and only A-Z are lower-cased.  Weights are whole numbers, so scores
don't depend on how documents are dealt to tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_ops.llm import hashing

# Search texts are sent to the tasks in portions of about this many characters.
PORTION_CHARS = 16_000_000
# Documents are inverted in slices of about this many bytes; each slice is searched for every text.
SEARCHED_BYTES = 4_000_000
NO_ID = np.iinfo(np.int64).max

Query = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Corpus:
    """Documents with terms, their terms with repeats, and how many documents hold each searched term."""

    documents: int
    terms: int
    holding: np.ndarray


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, hashing.Words]]:
    for batch in batches:
        for part in hashing.slices(batch, limit=SEARCHED_BYTES):
            yield part, hashing.words(part.column("text"), hashing.NOT_ALPHANUMERIC)


def _postings(found: hashing.Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term number, document and occurrences of each searched term in each document, in that order."""
    term = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
    at = np.flatnonzero(terms[term] == found.hashes)
    documents = max(len(found.offsets) - 1, 1)
    keys, occurrences = np.unique(term[at] * documents + found.of_text()[at], return_counts=True)
    return keys // documents, keys % documents, occurrences


def corpus_figures(docs: DataFrame, terms: np.ndarray) -> Corpus:
    """Count all documents, and those that hold each of ``terms`` (sorted hashes)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for _, found in _slices(batches):
            documents += int((found.counts > 0).sum())
            total += len(found.hashes)
            holding += np.bincount(_postings(found, terms)[0], minlength=len(terms))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], held])),
                                          pa.array(np.concatenate([[documents, total], holding[held]]))], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    figures = np.zeros(len(terms) + 2, np.int64)
    figures[np.asarray(counted.column("term")) + 2] = np.asarray(counted.column("n"))
    return Corpus(int(figures[0]), int(figures[1]), figures[2:])


def weigh(found: hashing.Words, terms: np.ndarray, corpus: Corpus) -> list[Query]:
    """Each search text's terms, rarest first, with their weights times their repeats."""
    weights = np.floor(1000 * np.log((2 * corpus.documents + 2) / (2 * corpus.holding + 1))).astype(np.int64)
    queries = []
    for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True):
        own, repeats = np.unique(np.searchsorted(terms, found.hashes[a:b]), return_counts=True)
        order = np.argsort(corpus.holding[own], kind="stable")
        order = order[corpus.holding[own[order]] > 0]
        queries.append((own[order], (weights[own] * repeats)[order]))
    return queries


class Inverted:
    """The posting lists of a slice of documents, with what each occurrence adds before its term's weight."""

    def __init__(self, found: hashing.Words, terms: np.ndarray, corpus: Corpus):
        term, self.document, occurrences = _postings(found, terms)
        length = 75 + 25 * found.counts * corpus.documents // max(corpus.terms, 1)
        self.share = 1_000_000_000 * occurrences // (1000 * occurrences + 12 * length[self.document])
        self.starts = np.searchsorted(term, np.arange(len(terms) + 1))
        self.documents = len(found.counts)
        self.most = np.zeros(len(terms), np.int64)
        np.maximum.at(self.most, term, self.share)

    def scores(self, query: Query, k: int, least: int) -> np.ndarray:
        """Every document's score, exact for those among the best ``k`` that reach ``least``; others may be too low."""
        terms, weights = query
        held = self.most[terms] > 0
        terms, weights = terms[held], weights[held]
        to_come = np.append(np.cumsum((weights * self.most[terms])[::-1])[::-1], 0)
        total, survivors = np.zeros(self.documents, np.int64), None
        if to_come[0] < least:
            return total
        for i, (term, weight) in enumerate(zip(terms.tolist(), weights.tolist(), strict=True)):
            a, b = self.starts[term], self.starts[term + 1]
            document, share = self.document[a:b], self.share[a:b]
            if survivors is None:
                total[document] += weight * share
                if self.documents >= k and to_come[i + 1] < total.max():
                    least = max(least, int(np.partition(total, -k)[-k]))
                if to_come[i + 1] < least:
                    survivors = np.flatnonzero(total)
            else:
                at = np.minimum(np.searchsorted(document, survivors), len(document) - 1)
                met = document[at] == survivors
                total[survivors[met]] += weight * share[at[met]]
        return total


def _best(batches: Iterator[pa.RecordBatch], terms: np.ndarray, corpus: Corpus, queries: list[Query], k: int) -> list[list[tuple[int, int]]]:
    """The ``k`` best documents of a task for each query, as (-score, doc_id)."""
    best: list[list[tuple[int, int]]] = [[] for _ in queries]
    for part, found in _slices(batches):
        inverted = Inverted(found, terms, corpus)
        ids = np.asarray(part.column("doc_id").fill_null(NO_ID))
        for number, query in enumerate(queries):
            least = -best[number][-1][0] if len(best[number]) == k else 1
            total = inverted.scores(query, k, least)
            if len(total) > k:
                least = max(least, int(np.partition(total, -k)[-k]))
            at = np.flatnonzero(total >= least)
            if len(at):
                best[number] = heapq.nsmallest(k, [*best[number], *zip((-total[at]).tolist(), ids[at].tolist(), strict=True)])
    return best


def _portions(items: DataFrame) -> Iterator[tuple[list[int | None], list[str | None]]]:
    ids, texts, size = [], [], 0
    for item_id, text in items.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= PORTION_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for the text of each item: item_id, rank (from 1), doc_id, score.

    Equal scores rank by ascending doc_id, those without one last.  Only scores
    above 0 count, so an item may have fewer rows; an item or document without
    terms has none.  Each row of ``items`` is a search of its own and each row of
    ``docs`` a document of its own, also when their ids repeat.  Ids are whole numbers.
    """
    docs, found = docs.select(F.col("doc_id").cast("bigint"), "text"), None
    before = 0
    for ids, texts in _portions(items):
        part = _search(docs, ids, texts, k, before)
        found = part if found is None else found.unionAll(part)
        before += len(ids)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search(docs: DataFrame, ids: list[int | None], texts: list[str | None], k: int, before: int) -> DataFrame:
    """The best documents of every task for one portion of items, numbered from ``before``."""
    searched = hashing.words(pa.array(texts, pa.string()), hashing.NOT_ALPHANUMERIC)
    terms = np.unique(searched.hashes)
    if len(terms):
        corpus = corpus_figures(docs, terms)
        queries = weigh(searched, terms, corpus)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(terms):
            return
        best = _best(batches, terms, corpus, queries, k)
        rows = [(before + n, ids[n], None if doc_id == NO_ID else doc_id, -score) for n, found in enumerate(best) for score, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(4)], ["item", "item_id", "doc_id", "score"])

    return docs.mapInArrow(run, "item bigint, item_id bigint, doc_id bigint, score bigint")
