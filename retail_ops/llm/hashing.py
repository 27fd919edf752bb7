"""Word and n-gram hashes of whole texts, computed column-wise over Arrow batches.

Words of a batch are found and hashed together with numpy, without a Python
object per word.  A word's hash depends only on its bytes, so equal words get
equal 64-bit hashes in every task of every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds the
# working memory of a task (about 40 bytes per byte of text).
SLICE_BYTES = 250_000

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _folded_bytes() -> np.ndarray:
    byte = np.arange(256, dtype=np.uint64)
    byte[65:91] += np.uint64(32)
    return mix(byte + np.uint64(1))


# One random-looking value per byte, equal for A-Z and a-z.
_BYTE = _folded_bytes()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        with np.errstate(over="ignore"):
            for k, base in enumerate((_PRIME, _INVERSE)):
                steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
                steps[0] = 1
                _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Words:
    """The words of some texts: ``hashes`` of all words in order; text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, starts: np.ndarray | None = None, ends: np.ndarray | None = None):
        self.hashes, self.offsets = hashes, offsets
        self.starts, self.ends = starts, ends  # where each word's bytes lie in the texts' joined bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of_text(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; a null is an empty text."""
    texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Hash every word of every text; A-Z count as a-z, words are runs of non-separator bytes."""
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 1, np.int8)
    inside[:n] = ~separators[data]
    change = np.diff(inside, prepend=np.int8(0))
    is_start, is_end = change == 1, change == -1
    # a text's end also ends its last word, and the next text starts afresh
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < n)]
    joined = cut[(inside[cut] == 1) & (inside[cut - 1] == 1)]
    is_start[joined] = True
    is_end[joined] = True
    starts, ends = np.flatnonzero(is_start), np.flatnonzero(is_end)
    power, inverse = _power_tables(n + 1)
    with np.errstate(over="ignore"):
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def shingles(found: Words, size: int) -> Words:
    """Hashes of every run of ``size`` words inside each text; a shorter text is one run of all its words."""
    h, counts = found.hashes, found.counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    first = np.arange(offsets[-1]) - np.repeat(offsets[:-1], made) + np.repeat(found.offsets[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    out = length.astype(np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            at = np.minimum(first + k, max(len(h) - 1, 0))
            out = np.where(k < length, mix(out * _PRIME + h[at]), out) if len(h) else out
    return Words(out, offsets)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``limit`` bytes; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
