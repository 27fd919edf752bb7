"""Corpus-wide counts for keys that many documents hold, without one row per key.

Documents are dealt into blocks of bounded size.  Each block sends its distinct
keys once, sorted, cut into hash ranges and packed as steps from key to key.  One task per range adds up
the counts of all blocks and answers each block with an array in the block's own
key order.  However common a key is, it takes one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text in a block, and the least number of blocks of a small corpus.
BLOCK_BYTES = 12_000_000
LEAST_BLOCKS = 64

# Bits of a key that are sent: of 10^13 distinct keys, about one in 1,800 shares them with another.
# In a full block, steps from key to key then take five bytes.
KEY_BITS = 54

ASKED = "block int, part int, kind int, first bigint, keys binary, counts binary"
ANSWERED = "block int, part int, kind int, totals binary, n_types bigint, n_tokens bigint, n_once bigint, n_twice bigint"


def n_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` the texts fill."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(LEAST_BLOCKS, -(-size // block_bytes))


def pack(values: np.ndarray) -> bytes:
    """Non-negative numbers in as few bytes each as the largest needs: all lowest bytes first, so that they compress well."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers that :func:`pack` packed."""
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view("<i8").ravel()


def ask(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, parts: int, figures: bool = False) -> pa.Table:
    """A row for each hash range that holds some of the sorted distinct 64-bit ``keys`` of a block.

    With ``figures`` the other ranges get a row too, so that the answers carry the figures of all ranges.
    """
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
    short = (keys >> np.uint64(64 - KEY_BITS)).astype(np.int64)
    sent = np.arange(parts) if figures else np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[k], cuts[k + 1]) for k in sent]
    same = lambda v: pa.array(np.full(len(sent), v, np.int32))
    return pa.Table.from_arrays(
        [same(block), pa.array(sent.astype(np.int32)), same(kind), pa.array([int(short[s][0]) if s.start < s.stop else 0 for s in spans], pa.int64()),
         pa.array([pack(np.diff(short[s], prepend=short[s][:1])) for s in spans], pa.binary()),
         pa.array([pack(counts[s]) for s in spans], pa.binary())],
        ["block", "part", "kind", "first", "keys", "counts"])


def _add_up(table: pa.Table) -> pa.Table:
    keys = [first + np.cumsum(unpack(steps)) for first, steps in zip(table.column("first").to_pylist(), table.column("keys").to_pylist(), strict=True)]
    ends = np.cumsum([len(k) for k in keys])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(c) for c in table.column("counts").to_pylist()])
    totals = np.bincount(where, counts, len(distinct)).astype(np.int64)
    stats = {"n_types": (totals > 0).sum(), "n_tokens": totals.sum(), "n_once": (totals == 1).sum(), "n_twice": (totals == 2).sum()}
    out = {k: table.column(k) for k in ("block", "part", "kind")}
    out["totals"] = pa.array([pack(t) for t in np.split(totals[where], ends[:-1])], pa.binary())
    return pa.table(out | {k: pa.array(np.full(table.num_rows, v, np.int64)) for k, v in stats.items()})


def add_up(asked: DataFrame) -> DataFrame:
    """Answer every block: for each key it sent, the key's count over all blocks.

    Each answer also carries figures of its hash range: distinct keys with a
    count, the sum of counts, and how many keys were counted once and twice.
    """
    return asked.groupBy("kind", "part").applyInArrow(_add_up, ANSWERED)


def answers(table: pa.Table, kind: int) -> tuple[np.ndarray, dict[str, int]]:
    """The totals of one kind in a block's key order, and the sums of the answers' figures."""
    table = table.filter(pa.compute.equal(table.column("kind"), kind)).sort_by("part")
    totals = np.concatenate([np.zeros(0, np.int64), *map(unpack, table.column("totals").to_pylist())])
    return totals, {k: int(np.asarray(table.column(k)).sum()) for k in ("n_types", "n_tokens", "n_once", "n_twice")}
