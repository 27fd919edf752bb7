"""Runs of repeated words in each text, and the texts with such runs collapsed.

A run is a stretch of words that repeats with some period at least four times, and
that no neighbouring word continues.  Texts full of them come from broken
extraction or from generators caught in a loop.

The words of many texts are searched together.  Prefix doubling sorts the suffixes
of all texts, and on the way names every block of 2, 4, 8, ... words.  Blocks of
2s words that start at every s-th word then ask for their next occurrence: the
smallest later position among the suffixes that begin with the block, which a
wavelet tree over the suffix array answers.  Inside a run of four periods of s to
2s words lies such a block with its next occurrence, and the occurrences progress
by exactly the period.  Each candidate period is then extended both ways as far as
the words repeat, by comparing the named blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retail_ops.llm import hashing

# A run has at least this many words, and repeats its period at least so many times.
LEAST_WORDS, LEAST_REPEATS = 6, 4
# Texts are searched in slices of about this many bytes; a task needs some 150 bytes for each word of a slice.
SEARCHED_BYTES = 2_000_000


class WaveletTree:
    """The smallest value not below a bound, in any range of an array."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []
        for bit in reversed(range(max(int(limit).bit_length(), 1))):
            one = (values >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~one)])))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each range [low, high) its smallest value of at least ``least``, or -1."""
        a, b, smaller = low, high, np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            right = (least >> bit) & 1 == 1
            smaller += np.where(right, zeros[b] - zeros[a], 0)
            a, b = (np.where(right, zeros[-1] + x - zeros[x], zeros[x]) for x in (a, b))
        found, value = smaller < high - low, np.zeros(len(low), np.int64)
        a, b = np.where(found, low, 0), np.where(found, high, 0)
        for bit, zeros in self.levels:
            left = zeros[b] - zeros[a]
            right = found & (smaller >= left)
            smaller = np.where(right, smaller - left, smaller)
            value |= right.astype(np.int64) << bit
            a, b = (np.where(right, zeros[-1] + x - zeros[x], zeros[x]) for x in (a, b))
        return np.where(found, value, -1)


def _named_blocks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The suffix array, the names of all blocks of 1, 2, 4, ... symbols, and where repeated blocks may recur.

    A block's name is the first place of the suffixes that begin with it.  For each
    block length of 2s come the repeated blocks at every s-th position: position,
    first and last place (exclusive) in the suffix array, and s.
    """
    suffixes = np.argsort(symbols, kind="stable")
    changed = np.diff(symbols[suffixes], prepend=-1) != 0
    places = np.arange(len(symbols))
    name = np.empty(len(symbols), np.int64)
    name[suffixes] = np.maximum.accumulate(np.where(changed, places, 0))
    names, repeated, size, place = [name], [], 1, places
    while True:
        alone = changed & np.append(changed[1:], True)
        place = place[~alone]
        if not len(place):
            return suffixes, names, repeated
        at = suffixes[place]
        following = np.where(at + size < len(name), name[np.minimum(at + size, len(name) - 1)], -1)
        keys = name[at] * (len(name) + 1) + following + 1
        order = np.argsort(keys, kind="stable")
        at, changed = at[order], np.diff(keys[order], prepend=-1) != 0
        suffixes[place] = at
        first = np.flatnonzero(changed)
        group = np.cumsum(changed) - 1
        length = np.diff(np.append(first, len(at)))[group]
        name = name.copy()
        name[at] = place[first][group]
        names.append(name)
        asks = (length > 1) & (at % size == 0)
        repeated.append(np.stack([at, name[at], name[at] + length, np.full(len(at), size)])[:, asks])
        size *= 2


def _same_words(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols are equal from positions a and b on (step 1), or before them (step -1)."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(names))):
        size = 1 << k
        x, y = (p + length if step > 0 else p - length - size for p in (a, b))
        inside = (x >= 0) & (y < len(names[k]))
        length += size * (inside & (names[k][np.where(inside, x, 0)] == names[k][np.where(inside, y, 0)]))
    return length


def runs(symbols: np.ndarray) -> np.ndarray:
    """All runs of a sequence of whole numbers from 0 on, as rows (start, length, period) in that order."""
    none = np.zeros((0, 3), np.int64)
    if not len(symbols):
        return none
    suffixes, names, repeated = _named_blocks(symbols)
    if not repeated:
        return none
    at, low, high, size = np.concatenate(repeated, axis=1)
    # only suffixes that begin with a repeated pair are asked for
    name = names[1][suffixes]
    again = name[1:] == name[:-1]
    paired = np.append(again, False) | np.append(False, again)
    before = np.concatenate([[0], np.cumsum(paired)])
    following = WaveletTree(suffixes[paired], len(symbols)).successor(before[low], before[high], at + 1)
    period = following - at
    fits = (following >= 0) & (period >= size) & (period < 2 * size)
    at, period = at[fits], period[fits]
    left = _same_words(names, at, at + period, -1)
    length = left + _same_words(names, at, at + period, 1) + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    return np.unique(np.stack([at - left, length, period], axis=1)[long], axis=0)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spaced: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes in a row, with a space after each word where ``spaced``, and where each word begins."""
    lengths = ends - starts + spaced
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    out = data[np.minimum(source, max(len(data) - 1, 0))]
    out[offsets[1:][spaced] - 1] = 0x20
    return out, offsets


def _strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and its words without those that only repeat a run's period."""
    found, (data, _) = hashing.words(texts), hashing.text_bytes(texts)
    n, text = len(found.starts), found.of_text()
    everywhere = np.zeros(n, bool)
    words = _strings(*_joined(data, found.starts, found.ends, everywhere), pa.large_binary())
    numbers = np.asarray(words.dictionary_encode().indices).astype(np.int64)
    # texts share no symbol, and a symbol of its own ends each text
    own = int(numbers.max(initial=0)) + 2
    symbols = np.arange(len(texts)).repeat(found.counts + 1) * own
    symbols[np.arange(n) + text] += numbers + 1
    start, length, period = runs(symbols).T
    of_text = np.searchsorted(found.offsets[1:] + np.arange(len(texts)), start, "right")
    start = start - of_text
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    kept = np.cumsum(depth[:n]) == 0
    last = np.diff(text[kept], append=-1) != 0
    collapsed, offsets = _joined(data, found.starts[kept], found.ends[kept], ~last)
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text[kept], minlength=len(texts)))])
    listed = pa.StructArray.from_arrays([pa.array(v) for v in (start - found.offsets[of_text], length, period)], ["start", "length", "period"])
    cuts = np.searchsorted(of_text, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), listed), _strings(collapsed, offsets[per_text], pa.large_string()).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, its ``runs`` (start, length and period in words, in that order) and its ``collapsed`` text.

    Words are numbered from 0.  The collapsed text keeps the first period of each run
    and joins the kept words by one space.  A text without words, or null, has no
    runs and an empty collapsed text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, limit=SEARCHED_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_collapse(part.column("text"))], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
