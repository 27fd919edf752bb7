"""Token-id files: documents as Huffman-coded token ids, in ascending doc_id order.

Documents are sorted by id and encoded with a ready-made tokenizer; each one ends
with an end id.  A file's rows are *packs* of consecutive documents.  The ids of a
pack are one string of bits under a canonical Huffman code whose lengths come from
the id counts of the whole corpus and are limited to ``MAX_BITS`` (or to what that many
different ids need at least), so one table lookup decodes an id.  Every ``STRIDE`` ids, the pack keeps the place of the next
bit; decoding starts at all these places at once.

The folder holds the packs (``packs``) and the code (``code``: id and code length).
A null text counts as empty and is stored as its end id.  Documents without an id
come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_ops.llm import hashing
from retail_ops.operators.ranking import running_total
from retail_ops.session import small_batches

MAX_BITS = 18
# A code starts at any of a byte's bits and has to end within four bytes.
LONGEST_CODE = 25
STRIDE = 128
# Ids in a pack, unless a single document has more.
PACK = 250_000
# Encoded words that a worker remembers.
REMEMBERED = 1_000_000
# Bytes of text that a worker gathers before it encodes them; fewer at once cost more time for each.
SLICE_BYTES = 1_500_000
# Bytes of text in one range of documents.
RANGE_BYTES = 16_000_000
# Up to this many files, the table of their starts (two numbers each) is broadcast.
MOST_BROADCAST = 1_000_000

PLAIN = "file int, start bigint, doc_ids array<bigint>, lengths array<int>, ids binary"


class WordEncoder:
    """Encodes whole texts by encoding each distinct word once.

    The tokenizer must cut texts at white space, ignore the case of ASCII letters
    and mark the last id of a run of letters with ``</w>``.  Texts holding the mark
    of a special token are given to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        # hashes of known words in ascending order; word k has ids[starts[k]:starts[k] + sizes[k]]
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, many to a line where they are letters with at most a stop or comma after them."""
        plain, tailed, other = [], [], []
        for k, word in enumerate(words):
            if word.lower().isalpha():
                plain.append(k)
            elif word[-1] in ".," and word[:-1].lower().isalpha():
                tailed.append(k)
            else:
                other.append(k)
        ids, sizes, order = [self.ids], [], []
        for group, ends, line in ((plain, 1, 400), (tailed, 2, 400), (other, 0, 1)):
            for at in range(0, len(group), 40_000):
                some = group[at:at + 40_000]
                lines = [" ".join([words[k] for k in some[i:i + line]]) for i in range(0, len(some), line)]
                encoded = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
                flat = np.concatenate(encoded)
                cuts = np.flatnonzero(self.ends_word[flat])[ends - 1::ends] + 1 if ends else np.cumsum([len(e) for e in encoded])
                ids.append(flat)
                sizes.append(np.diff(cuts, prepend=0))
                order += some
        sizes = np.concatenate(sizes)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        sort = np.argsort(hashes[order])
        new = hashes[order][sort]
        places = np.searchsorted(self.hashes, new)
        self.hashes, self.ids = np.insert(self.hashes, places, new), np.concatenate(ids)
        self.starts, self.sizes = np.insert(self.starts, places, starts[sort]), np.insert(self.sizes, places, sizes[sort])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        found = hashing.words(texts)
        data = hashing.text_bytes(texts)[0]
        distinct, first, word = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > REMEMBERED:
            self._forget()
        places = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[places] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            spans = zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist(), strict=True)
            self._learn(distinct[new], [data[a:b].tobytes().decode() for a, b in spans])
        known = np.searchsorted(self.hashes, distinct)[word]
        count = self.sizes[known] if len(known) else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(count)])
        out = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[known] - ends[:-1], count)] if len(known) else np.zeros(0, np.uint32)
        lengths = ends[found.offsets[1:]] - ends[found.offsets[:-1]]
        special = np.flatnonzero(pa.compute.match_substring(texts.fill_null(""), "<|").to_numpy(zero_copy_only=False))
        if len(special):
            parts = np.split(out, np.cumsum(lengths)[:-1])
            for i in special:
                parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            out, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        return out, lengths


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, kept between its tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def _with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def gathered(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at least ``limit`` bytes of text, but the last, and less than twice that unless a text is longer."""
    held, size = [], 0
    for batch in batches:
        for part in hashing.slices(batch, limit=limit):
            held.append(part)
            size += len(hashing.text_bytes(part.column("text"))[0])
            if size >= limit:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _packs(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, start = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        docs, counts, held, total = [], [], [], 0

        def pack() -> pa.RecordBatch:
            row = [file, start, docs, counts, np.concatenate(held).astype("<u4").tobytes()]
            return pa.RecordBatch.from_pylist([dict(zip(("file", "start", "doc_ids", "lengths", "ids"), row, strict=True))], pa.schema([
                ("file", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("ids", pa.binary())]))

        for part in gathered(batches):
            ids, lengths = _with_end(*encoder.encode(part.column("text")), end_id)
            for doc, some in zip(part.column("doc_id").to_pylist(), np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
                if docs and total + len(some) > PACK:
                    yield pack()
                    docs, counts, held, total, start = [], [], [], 0, start + total
                docs.append(doc)
                counts.append(len(some))
                held.append(some)
                total += len(some)
        if docs:
            yield pack()

    return run


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """The bits of each id in the best prefix code without codes longer than ``limit``; 0 for ids that do not occur.

    More ids than codes of ``limit`` bits raise the limit, up to ``LONGEST_CODE`` bits.
    This is package-merge: on each level, pairs from the level below compete with
    single ids, and an id gets one bit for each level on which it is taken.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, (len(used) - 1).bit_length())
    if limit > LONGEST_CODE:
        raise ValueError(f"{len(used)} different ids need codes of more than {LONGEST_CODE} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights, levels = counts[order].astype(np.float64), []
    below = np.zeros(0)
    for _ in range(limit):
        both = np.concatenate([weights, below])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(weights))
        merged = both[rank]
        below = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * len(order) - 2
    for single in reversed(levels):
        alone = int(single[:taken].sum())
        lengths[order[:alone]] += 1
        taken = 2 * (taken - alone)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; the lengths alone define them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    below = lengths.max() - lengths[order]
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(1 << below) - (1 << below)) >> below
    return codes


def to_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids as a string of bits, and the bit at which every ``STRIDE``-th id begins."""
    size = lengths[ids]
    ends = np.cumsum(size)
    starts = ends - size
    window = codes[ids] << (32 - size - (starts & 7))
    out = np.zeros((int(ends[-1]) + 7 >> 3) + 4 if len(ids) else 4)
    for k in range(4):
        out += np.bincount((starts >> 3) + k, window >> (24 - 8 * k) & 255, len(out))
    return out.astype(np.uint8).tobytes(), starts[::STRIDE]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id that any bits begin with, as many bits as the longest code has, and the length of its code."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max())
    ids = np.repeat(order, 1 << (longest - lengths[order]))
    ids = np.concatenate([ids, np.zeros((1 << longest) - len(ids), ids.dtype)])
    return ids.astype(np.uint32), np.maximum(lengths[ids], 1).astype(np.uint8)


def from_bits(bits: bytes, checkpoints: np.ndarray, count: int, lengths: np.ndarray,
              table: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """The ``count`` ids of a string of bits, decoded from all checkpoints side by side; many strings can share one ``table``."""
    ids, sizes = table or decoding_table(lengths)
    longest = int(lengths.max())
    data = np.frombuffer(bits, np.uint8).astype(np.uint32)
    data = np.concatenate([data, np.zeros(4, np.uint32)])
    word = data[:-3] << np.uint32(24) | data[1:-2] << np.uint32(16) | data[2:-1] << np.uint32(8) | data[3:]
    at, out = checkpoints.astype(np.int64), np.zeros((STRIDE, len(checkpoints)), np.uint32)
    for k in range(STRIDE):
        byte = np.minimum(at >> 3, len(word) - 1)
        entry = (word[byte] << (at & 7).astype(np.uint32)) >> np.uint32(32 - longest)
        out[k] = ids[entry]
        at = at + sizes[entry]
    return out.T.ravel()[:count]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids").to_pylist():
            some = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
            some[:len(total)] += total
            total = some
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _shorten(lengths: np.ndarray):
    codes = canonical_codes(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [to_bits(np.frombuffer(ids, "<u4"), lengths, codes) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in ("file", "start", "doc_ids", "lengths")),
                 pa.array([c.tolist() for _, c in coded], pa.list_(pa.int64())), pa.array([b for b, _ in coded], pa.binary())],
                ["file", "start", "doc_ids", "lengths", "checkpoints", "bits"])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every document and write the packs and their code under ``path``, a new folder."""
    spark = docs.sparkSession
    small_batches(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(
        max(spark.sparkContext.defaultParallelism, size // RANGE_BYTES + 1), "doc_id").sortWithinPartitions("doc_id")
    ranges.mapInArrow(_packs(tokenizer_json, end_id), PLAIN).write.option("compression", "zstd").parquet(f"{path}/plain")
    plain = spark.read.parquet(f"{path}/plain")
    # at most one row for each id of the vocabulary
    counted = plain.select("ids").mapInArrow(_count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, bits int").write.parquet(f"{path}/code")
    plain.mapInArrow(_shorten(lengths), "file int, start bigint, doc_ids array<bigint>, lengths array<int>, "
                     "checkpoints array<bigint>, bits binary").write.option("compression", "none").parquet(f"{path}/packs")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: doc_id, start (ids of all documents before it), n_tokens and ids."""
    small_batches(spark)
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["id"]] = code["bits"]
    packs = spark.read.parquet(f"{path}/packs")
    sizes = packs.select("file", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"), F.lit(0).alias("all"))
    files = running_total(sizes.groupBy("all", "file").agg(F.sum("n").alias("n")), ["all"], [F.col("file")], F.col("n"), "before")
    files = files.select("file", "before").checkpoint()
    if files.count() <= MOST_BROADCAST:
        files = F.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["lengths"], np.int64)
                ids = from_bits(row["bits"], np.array(row["checkpoints"]), counts.sum(), lengths, table)
                ends = np.cumsum(counts)
                for low in range(0, len(counts), 1000):
                    high = min(low + 1000, len(counts))
                    a = ends[low] - counts[low]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][low:high], pa.int64()), pa.array(row["start"] + ends[low:high] - counts[low:high]), pa.array(counts[low:high]),
                         pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends[low:high] - a]), pa.int32()), pa.array(ids[a:ends[high - 1]].astype(np.int32)))],
                        ["doc_id", "start", "n_tokens", "ids"])

    return packs.join(files, "file").select(
        (F.col("start") + F.col("before")).alias("start"), "doc_ids", "lengths", "checkpoints", "bits").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids array<int>")


def ids_crc32(files: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``: the checksum of the ids as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            flat = np.asarray(lists.flatten()).astype("<u4")
            cuts = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))]).astype(int).tolist()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
