"""Language-model scores from a weighted backoff automaton over n-grams.

A state of the automaton is a run of words seen in the training texts, at most as
long as the model has ``priors``; the root is the empty run.  A state has an arc for
each word seen after it, and a failure arc to the state without its first word.
The root has an arc for every word and one for unknown words.  Reading a text from
left to right, the state is the longest known run of last words; the next word takes
its arc from there, or else failure arcs until a state has one.  The weights on the
way add up to the text's log10 probability.

Weights are smoothed: absolute discounting at the root, whose discount is the mass
of unknown words, and at every other state as many imagined draws from the next
shorter one as the prior of its length says.  An arc's weight thus holds a share of
the shorter states' weights, and a failure arc's weight is the share of the imagined
draws.  States at the beginning of a text reach back to the end before it, no further.

The automaton grows with the corpus, so no task holds it whole.  Texts are dealt
into blocks, and each block is read through the part of the automaton that its
own n-grams can reach (see :mod:`retail_ops.llm.blocks`), all tokens side by side.

A null text counts as empty; it has one token, its end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ops.llm import blocks, hashing

END = np.uint64(0xE1D)
# Imagined draws at states of one word, of two words, and so on.
PRIORS = (300.0, 10.0)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens (words, then one end per text), and how many each text has."""
    found = hashing.words(texts)
    tokens = np.full(len(found.hashes) + len(texts), END)
    tokens[np.arange(len(found.hashes)) + found.of_text()] = found.hashes
    return tokens, found.counts + 1


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a block and each text's number of tokens, worked out slice by slice."""
    parts = [_tokens(part.column("text")) for batch in table.combine_chunks().to_batches() for part in hashing.slices(batch)]
    return np.concatenate([tokens for tokens, _ in parts]), np.concatenate([counts for _, counts in parts])


def _grams(tokens: np.ndarray, counts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the places of the tokens that end such an n-gram, and the n-grams' hashes."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = tokens
    yield np.arange(len(tokens)), grams
    for length in range(2, longest + 1):
        with np.errstate(over="ignore"):
            grams = hashing.mix(np.concatenate([[END], grams[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens)
        ends = np.flatnonzero(place >= length - 2)
        yield ends, grams[ends]


def _count(parts: int, longest: int):
    def count(table: pa.Table) -> pa.Table:
        tokens, counts = _read(table)
        learn = np.repeat(np.asarray(table.column("learn")), counts).astype(np.int64)
        block, asked = table.column("block")[0].as_py(), []
        for length, (ends, grams) in enumerate(_grams(tokens, counts, longest), 1):
            distinct, where = np.unique(grams, return_inverse=True)
            times = np.bincount(where, learn[ends], len(distinct)).astype(np.int64)
            asked.append(blocks.ask(block, length, distinct, times, parts, figures=length == 1))
        return pa.concat_tables(asked)

    return count


def _score(priors: Sequence[float]):
    def score(texts: pa.Table, answered: pa.Table) -> pa.Table:
        tokens, counts = _read(texts)
        text = np.repeat(np.arange(len(counts)), counts)
        for length, (ends, grams) in enumerate(_grams(tokens, counts, len(priors) + 1), 1):
            totals, corpus = blocks.answers(answered, length)
            distinct, where = np.unique(grams, return_inverse=True)
            if length == 1:
                seen, n, types = totals[where], corpus["n_tokens"], corpus["n_types"]
                known, base = seen > 0, np.log10((seen + 0.1) / (n + 0.1 * (types + 1)))
                once, twice = corpus["n_once"], corpus["n_twice"]
                discount = once / (once + 2 * twice) if 0 < once and 0 < twice else 0.5
                # the root's arcs; a word without a count takes the arc of unknown words
                weight = np.where(known, seen - discount, discount * types) / n if n else np.ones(len(seen))
                of_end = totals[np.searchsorted(distinct, END)]
                continue
            # how often training texts reached the state before each token; a text starts in the state of an end
            state = np.concatenate([[of_end], seen[:-1]])[ends]
            seen = np.zeros(len(tokens), np.int64)
            seen[ends] = totals[where]
            prior = priors[length - 2]
            weight[ends] = (seen[ends] + prior * weight[ends]) / (state + prior)
        rows = texts.num_rows
        add = lambda x: np.bincount(text, x, rows)
        return pa.table({
            "doc_id": texts.column("doc_id"), "learn": texts.column("learn"),
            "n_tokens": counts.astype(np.int64), "n_known": add(known).astype(np.int64),
            "train_tokens": np.full(rows, n), "base_score": add(base), "score": add(np.log10(weight))})

    return score


def score_documents(docs: DataFrame, learn: Column, priors: Sequence[float] = PRIORS) -> DataFrame:
    """Score every whole text by a model of the texts for which ``learn`` (a condition on ``doc_id``) holds.

    The model knows runs of one word more than there are ``priors``.

    Returns doc_id, learn, n_tokens, n_known (tokens whose word the model has
    seen), train_tokens, base_score (log10 probability under single-word counts
    with 0.1 added to each) and score (log10 probability under the automaton).
    """
    parts = blocks.n_blocks(docs)
    dealt = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("block"))
    answered = blocks.add_up(dealt.groupBy("block").applyInArrow(_count(parts, len(priors) + 1), blocks.ASKED))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        _score(priors), f"doc_id {id_type}, learn boolean, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double, score double")
