"""N-gram Jaccard join: texts whose sets of word n-grams overlap enough.

A text's set holds its distinct runs of five words (a shorter text: all its words
as one run).  Two texts link when their sets' Jaccard similarity reaches 0.8.
The join is exact and runs in three steps:

1. *Families.*  All n-grams have one global order: a fixed third of them comes
   first, rare before frequent, then the rest.  Linked sets share an n-gram
   among their first ones, so texts are gathered into families that share such
   an n-gram.  Most texts have enough n-grams of their own to share none.
2. *Prefix trees.*  A family is cut into cells by set size.  For each pair of
   cells that can hold linked sets, one side's ordered sets form a trie.  One
   walk over it carries the overlap of each shared beginning with all sets of
   the other side, and leaves a subtree as soon as what remains of its sets
   cannot lift any overlap far enough.
3. *Components.*  Each task passes on only as many links as connect its texts.

Copies of a text are joined once.  Null texts and texts without words have an
empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ops.llm import blocks, hashing
from retail_ops.llm.components import connected_components, local_forest
from retail_ops.operators.joins import spread
from retail_ops.session import small_batches

WORDS = 5
# Similarity as a fraction: 80 / 100.
SHARE, WHOLE = 80, 100
# The part of all n-grams that comes first in the global order and is counted.
COUNTED = np.uint64(int(0.35 * (1 << 64)))
# Texts in one cell of a large family.
CELL = 1024
# Texts of a block whose n-grams are ordered together.
TEXTS = 256


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending within the text, and the texts' offsets."""
    grams = hashing.shingles(hashing.words(texts), WORDS)
    text = grams.of_text()
    order = np.lexsort((grams.hashes, text))
    text, hashes = text[order], grams.hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def prefix_length(sizes: np.ndarray) -> np.ndarray:
    """How many of a set's first n-grams any linked set must share one of."""
    return np.where(sizes > 0, sizes - -(-SHARE * sizes // WHOLE) + 1, 0)


def _first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set size and the n-grams that its beginning in the global order can hold."""
    for batch in batches:
        for part in hashing.slices(batch):
            grams, offsets = _sets(part.column("text"))
            sizes = np.diff(offsets)
            text = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(grams)) - offsets[text]
            kept = (grams < COUNTED) | (place < prefix_length(sizes)[text])
            cuts = np.searchsorted(text[kept], np.arange(len(sizes) + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("holder"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(grams[kept].view(np.int64)))],
                ["doc_id", "holder", "n_shingles", "grams"])


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table.column("grams").combine_chunks()
    return np.asarray(lists.flatten()).view(np.uint64), np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))


def _ask(parts: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(_flat(table)[0], return_counts=True)
        return blocks.ask(table.column("block")[0].as_py(), 0, keys, counts.astype(np.int32), parts)

    return ask


SIZE, GRAM, LINK = 0, 1, 2
# Stands for a missing doc_id, after all others.
NO_ID = (1 << 63) - 1


def _shared(texts: pa.Table, keys: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the texts' first n-grams that other texts hold too, and the id of each one's text."""
    grams, text = _flat(texts)
    ids, sizes = (np.asarray(texts.column(k)).astype(np.int64) for k in ("doc_id", "n_shingles"))
    held, counted = totals[np.searchsorted(keys, grams)], grams < COUNTED
    order = np.lexsort((grams, np.where(counted, held, 0), ~counted, text))
    text, grams, held = text[order], grams[order], held[order]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    shared = (place < prefix_length(sizes)[text]) & (held > 1)
    return grams[shared], ids[text[shared]]


def _families(texts: pa.Table, answered: pa.Table) -> pa.Table:
    """Rows of three kinds: set sizes, one text of the block for each shared n-gram, and links inside the block."""
    ids, sizes = (np.asarray(texts.column(k)).astype(np.int64) for k in ("doc_id", "n_shingles"))
    keys, (totals, _) = np.unique(_flat(texts)[0]), blocks.answers(answered, 0)
    # a few texts at a time, since ordering takes several times the n-grams' own memory
    found = [_shared(texts.slice(at, TEXTS), keys, totals) for at in range(0, len(texts), TEXTS)]
    gram, doc = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((doc, gram))
    gram, doc = gram[order], doc[order]
    first = np.searchsorted(gram, gram)
    a, b = local_forest(doc, doc[first]) if len(doc) else (doc, doc)
    new = first == np.arange(len(gram))
    kinds = np.repeat(np.array([SIZE, GRAM, LINK], np.int32), [len(ids), new.sum(), len(a)])
    return pa.table({"kind": kinds, "a": np.concatenate([ids, doc[new], a]),
                     "b": np.concatenate([sizes, gram[new].view(np.int64), b])})


def trie_links(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``left``, in ``right``) of all linked sets; sets are arrays of distinct hashes.

    The order inside the trie puts n-grams held by many sets first, so the
    sets of ``right`` share long beginnings.
    """
    flat, side = np.concatenate([*left, *right]), len(left)
    grams, gram, count = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.lexsort((grams, -count))] = np.arange(len(grams))
    ends = np.cumsum([len(s) for s in (*left, *right)])
    ranked = np.split(rank[gram], ends[:-1])
    holders = np.repeat(np.arange(side), [len(s) for s in left])
    held = np.concatenate(ranked[:side])
    order = np.argsort(held, kind="stable")
    holders, starts = holders[order], np.searchsorted(held[order], np.arange(len(grams) + 1))
    order = sorted(((np.sort(r).tolist(), j) for j, r in enumerate(ranked[side:])))
    sets, names = [s for s, _ in order], [j for _, j in order]
    sizes = np.array([len(s) for s in left])
    lengths = np.array([len(s) for s in sets])
    out: list[tuple[np.ndarray, int]] = []
    stack = [(0, len(sets), 0, np.zeros(side, np.int64))]
    while stack:
        low, high, depth, overlap = stack.pop()
        first, last = sets[low], sets[high - 1]
        end, most = depth, min(len(first), len(last))
        if low == high - 1:
            end = most
        else:
            while end < most and first[end] == last[end]:
                end += 1
        if end > depth:
            met = [holders[starts[g]:starts[g + 1]] for g in first[depth:end]]
            overlap = overlap + np.bincount(np.concatenate(met), minlength=side)
        shortest, longest = lengths[low:high].min(), lengths[low:high].max()
        # the union is at least as large as if all that remains were shared
        best = overlap + (longest - end)
        if not (WHOLE * best >= SHARE * (sizes + shortest - np.minimum(best, shortest))).any():
            continue
        while low < high and len(sets[low]) == end:
            hits = np.flatnonzero(WHOLE * overlap >= SHARE * (sizes + end - overlap))
            out.append((hits, names[low]))
            low += 1
        while low < high:
            step, top = sets[low][end], low + 1
            while top < high and sets[top][end] == step:
                top += 1
            stack.append((low, top, end, overlap))
            low = top
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([h for h, _ in out]), np.repeat([j for _, j in out], [len(h) for h, _ in out]).astype(np.int64)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the text's set for each pair of cells that it takes part in."""
    for batch in batches:
        for part in hashing.slices(batch):
            grams, offsets = _sets(part.column("text"))
            sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(grams.view(np.int64)))
            cells = part.column("cells")
            row = np.repeat(np.arange(part.num_rows), np.asarray(cells.value_lengths()))
            pairs = cells.flatten()
            for at in range(0, len(row), 2000):
                some = pa.array(row[at:at + 2000])
                yield pa.RecordBatch.from_arrays(
                    [*(pairs.field(k).slice(at, 2000) for k in range(3)), part.column("doc_id").take(some), sets.take(some)],
                    ["family", "pair", "side", "doc_id", "grams"])


def _join(table: pa.Table) -> pa.Table:
    """Links that connect what is linked in one pair of cells, for each family in the table."""
    table = table.combine_chunks().sort_by([("family", "ascending"), ("doc_id", "ascending")])
    family, side, ids = (np.asarray(table.column(k)) for k in ("family", "side", "doc_id"))
    lists = table.column("grams").combine_chunks()
    sets = np.split(np.asarray(lists.flatten()).view(np.uint64), np.cumsum(np.asarray(lists.value_lengths()))[:-1])
    a, b = [ids[:0]], [ids[:0]]
    cuts = np.flatnonzero(np.diff(family, prepend=family[0] - 1, append=family[-1] + 1))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        rows = np.arange(low, high)
        left, right = rows[side[rows] != 1], rows[side[rows] != 0]
        if len(left) and len(right):
            i, j = trie_links([sets[k] for k in left], [sets[k] for k in right])
            i, j = left[i], right[j]
            one, other = local_forest(ids[i[i != j]], ids[j[i != j]])
            a.append(one)
            b.append(other)
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _cells(members: DataFrame) -> DataFrame:
    """Deal families into cells: doc_id and the (family, pair, side) entries in which its set is joined.

    Linked sets differ in size by a quarter at most, so size classes that wide
    only meet themselves and their neighbours.  A family of up to ``CELL``
    texts is one cell, and such families share tasks.
    """
    size_class = F.floor(F.log("n_shingles") / float(np.log(WHOLE / SHARE)) + 1e-9).cast("int")
    classes = members.groupBy("family", size_class.alias("class")).count()
    whole = classes.groupBy("family").agg(F.sum("count").alias("texts"))
    cut = (classes.join(whole.where(F.col("texts") > CELL), "family")
           .select("family", "class", F.ceil(F.col("count") / CELL).cast("int").alias("cells")).checkpoint())
    near = (cut.select("family", F.col("class").alias("other"), F.col("cells").alias("other_cells"),
                       F.explode(F.array(F.col("class") - 1, F.col("class"), F.col("class") + 1)).alias("class"))
            .join(cut, ["family", "class"]).groupBy("family", "class")
            .agg(F.first("cells").alias("cells"), F.collect_list(F.struct("other", "other_cells")).alias("others")).checkpoint())
    own = F.struct(F.col("class").alias("class"), F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int").alias("cell"))
    others = F.flatten(F.transform("others", lambda o: F.transform(
        F.sequence(F.lit(0), o["other_cells"] - 1), lambda c: F.struct(o["other"].alias("class"), c.alias("cell")))))
    pair = lambda o: F.struct(
        F.col("family").alias("family"), F.xxhash64("family", F.least(F.col("own"), o), F.greatest(F.col("own"), o)).alias("pair"),
        F.when(F.col("own") == o, 2).when(F.col("own") < o, 0).otherwise(1).alias("side"))
    shared = F.array(F.struct(F.col("family").alias("family"), F.pmod(F.xxhash64("family"), F.lit(4096)).alias("pair"), F.lit(2).alias("side")))
    return (members.withColumn("class", size_class).join(near, ["family", "class"], "left")
            .withColumn("own", own).withColumn("places", others)
            .select("doc_id", F.when(F.col("cells").isNull(), shared).otherwise(F.transform("places", pair)).alias("cells")))


def link_texts(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles (set size) and component_id (smallest doc_id reachable by links).

    Texts are told apart by their hash, so rows that share a doc_id or have none get
    the values of their own text.  A row without a doc_id has no component_id.
    """
    small_batches(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("row_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("holder"),
                       F.xxhash64(text).alias("doc_id"), text.alias("text"))
    copies = rows.groupBy("doc_id").agg(F.min("holder").alias("holder")).checkpoint()
    parts = blocks.n_blocks(rows)
    # the first row with a text stands for all its copies
    grams = (rows.mapInArrow(_first_grams, "doc_id bigint, holder bigint, n_shingles bigint, grams array<bigint>")
             .join(copies, ["doc_id", "holder"], "left_semi").drop("holder").dropDuplicates(["doc_id"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")))
    answered = blocks.add_up(grams.groupBy("block").applyInArrow(_ask(parts), blocks.ASKED))
    found = grams.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(_families, "kind int, a bigint, b bigint").checkpoint()
    shared = found.where(F.col("kind") == GRAM).groupBy("b").agg(F.sort_array(F.collect_set("a")).alias("texts")).where(F.size("texts") > 1)
    chained = shared.select(F.explode(F.arrays_zip(F.slice("texts", 2, F.size("texts")).alias("a"), F.slice("texts", 1, F.size("texts") - 1).alias("b"))).alias("link"))
    families = connected_components(found.where(F.col("kind") == LINK).select("a", "b").union(chained.select("link.a", "link.b")))
    sizes = found.where(F.col("kind") == SIZE).select(F.col("a").alias("doc_id"), F.col("b").alias("n_shingles"))
    members = families.select(F.col("id").alias("doc_id"), F.col("component").alias("family")).join(sizes, "doc_id").checkpoint()
    places = _cells(members).join(copies, "doc_id")
    placed = (rows.join(places, ["doc_id", "holder"]).mapInArrow(
        _place, "family bigint, pair bigint, side int, doc_id bigint, grams array<bigint>"))
    links = placed.groupBy("pair").applyInArrow(_join, "a bigint, b bigint")
    linked = (copies.join(connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .join(sizes, "doc_id").withColumn("component", F.coalesce("component", "doc_id")).checkpoint())
    first = linked.groupBy(F.col("component").alias("of")).agg(F.min("holder").alias("first"))
    groups = linked.join(first, (F.col("component") == F.col("of")) & (spread("component") == spread("of"))).select(
        F.col("doc_id").alias("text_id"), "n_shingles", "first").checkpoint()
    return rows.drop("text").join(groups, (F.col("doc_id") == F.col("text_id")) & (spread("doc_id") == spread("text_id"))).select(
        F.col("row_id").alias("doc_id"), F.col("n_shingles").cast("bigint").alias("n_shingles"),
        F.when((F.col("n_shingles") > 0) & F.col("row_id").isNotNull(), F.col("first")).otherwise(F.col("row_id")).alias("component_id"))
