"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are scaled to length 1, so a cosine of ``min_cosine`` is a distance of
epsilon.  They are laid on a grid with cells of that width along their leading
principal directions and sorted by cell.  Consecutive vectors form blocks.  Two
blocks are compared only if their bounding boxes come within epsilon of each
other, and a pair of large blocks is first halved, again and again, as long as
halves can be proved distant.

The directions come from a bounded sample; they decide how much is skipped, never
what is found.  Equal vectors are compared once and count as often as they occur;
rows are told apart by their vectors, so those that share a vec_id or have none each
get the values of their own vector.
Vectors that are null, zero, or hold null or non-finite components link with
nothing, and vectors of different lengths do not link with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ops.llm.components import connected_components, local_forest

MIN_COSINE = 0.9
DIRECTIONS = 8
SAMPLE = 5000
BLOCK = 2048
# Below this many vectors, an interval is compared whole.
LEAST = 256


def principal_directions(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading principal directions of a bounded sample of unit vectors, as columns."""
    rows = vectors.where(F.size("vector") == size).orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    x = np.stack(rows["vector"]).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x -= x.mean(0)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :DIRECTIONS]


def _unit(flat: bytes, size: int) -> np.ndarray:
    x = np.frombuffer(flat, np.float32).reshape(-1, size).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _grid(directions: np.ndarray, epsilon: float):
    names = [f"cell_{k}" for k in range(directions.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column("vector").flatten(), np.float64).reshape(batch.num_rows, -1)
            x = x / np.linalg.norm(x, axis=1, keepdims=True) if batch.num_rows else np.zeros((0, len(directions)))
            cells = np.floor(x @ directions / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(cells[:, k]) for k in range(len(names)))],
                                             [*batch.schema.names, *names])

    return run, names


def _blocks(directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= BLOCK:
                table = pa.Table.from_batches(held).combine_chunks()
                yield pack(table.slice(0, BLOCK))
                held = table.slice(BLOCK).to_batches()
        if sum(b.num_rows for b in held):
            yield pack(pa.Table.from_batches(held).combine_chunks())

    def pack(table: pa.Table) -> pa.RecordBatch:
        flat = np.asarray(table.column("vector").combine_chunks().flatten(), np.float32)
        place = _unit(flat.tobytes(), len(directions)) @ directions
        ids, copies = (np.asarray(table.column(k)).astype(np.int64) for k in ("id", "copies"))
        return pa.RecordBatch.from_arrays(
            [pa.array([int(ids.min())]), pa.array([place.min(0).tolist()]), pa.array([place.max(0).tolist()]),
             pa.array([ids.tobytes()]), pa.array([copies.tobytes()]), pa.array([flat.tobytes()])],
            ["block", "low", "high", "ids", "copies", "vectors"])

    return run


def _links(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, epsilon: float, min_cosine: float,
           at: tuple[int, int] = (0, 0)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked vectors in two intervals; halves whose boxes lie apart are skipped."""
    gap = np.maximum(0, np.maximum(px.min(0) - py.max(0), py.min(0) - px.max(0)))
    if gap @ gap > epsilon * epsilon * (1 + 1e-9):
        return
    if max(len(x), len(y)) <= LEAST:
        i, j = np.nonzero(x @ y.T >= min_cosine)
        yield i + at[0], j + at[1]
    elif len(x) >= len(y):
        h = len(x) // 2
        yield from _links(x[:h], y, px[:h], py, epsilon, min_cosine, at)
        yield from _links(x[h:], y, px[h:], py, epsilon, min_cosine, (at[0] + h, at[1]))
    else:
        h = len(y) // 2
        yield from _links(x, y[:h], px, py[:h], epsilon, min_cosine, at)
        yield from _links(x, y[h:], px, py[h:], epsilon, min_cosine, (at[0], at[1] + h))


def _compare(directions: np.ndarray, epsilon: float, min_cosine: float):
    """For each pair of blocks: how many vectors each vector links with, and links that connect them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                same = row["block"] == row["other"]
                ids, copies, x = [], [], []
                for side in ("", "other_"):
                    ids.append(np.frombuffer(row[f"{side}ids"], np.int64))
                    copies.append(np.frombuffer(row[f"{side}copies"], np.int64))
                    x.append(_unit(row[f"{side}vectors"], len(directions)))
                found = [*_links(*x, *(v @ directions for v in x), epsilon, min_cosine)]
                i, j = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, int) for k in (0, 1))
                if same:
                    i, j = i[i != j], j[i != j]
                counts = [np.bincount(i, copies[1][j], len(ids[0]))]
                if not same:
                    counts.append(np.bincount(j, copies[0][i], len(ids[1])))
                rows = [(v[c > 0], c[c > 0].astype(np.int64), None) for v, c in zip(ids, counts, strict=False)]
                a, b = local_forest(ids[0][i], ids[1][j]) if len(i) else (ids[0][:0], ids[0][:0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([*(r[0] for r in rows), a])),
                     pa.array([*np.concatenate([r[1] for r in rows]).tolist(), *[None] * len(a)], pa.int64()),
                     pa.array([*[None] * sum(len(r[0]) for r in rows), *b.tolist()], pa.int64())], ["a", "n", "b"])

    return run


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors within ``min_cosine``) and component_id (smallest vec_id reachable)."""
    epsilon = float(np.sqrt(2 - 2 * min_cosine))
    vector = F.col("embedding").cast("array<float>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists(vector, lambda v: v != 0)
    keys = [F.xxhash64(vector).alias("key_1"), F.xxhash64(vector, F.lit(1)).alias("key_2")]
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"),
                             F.coalesce(usable, F.lit(False)).alias("usable"), *keys)
    distinct = (rows.where("usable").groupBy("key_1", "key_2")
                .agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
                .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    found = None
    for (size,) in distinct.select(F.size("vector")).distinct().collect():
        part = _compared(distinct.where(F.size("vector") == size).select("id", "copies", "vector"), size, epsilon, min_cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = found.checkpoint()
    counts = found.where("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    members = connected_components(found.where("b is not null").select("a", "b"))
    least = members.join(distinct.select("id", "least"), "id").groupBy("component").agg(F.min("least").alias("component_id"))
    groups = (distinct.select("key_1", "key_2", "id", "least", "copies").join(counts, "id", "left")
              .join(members.join(least, "component").select("id", "component_id"), "id", "left")
              .select("key_1", "key_2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "least").alias("component")).checkpoint())
    return rows.drop("vector").join(groups, ["key_1", "key_2"], "left").select(
        "vec_id", F.when(F.col("usable"), F.col("n_links")).otherwise(0).alias("n_links"),
        F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id"))


def _compared(vectors: DataFrame, size: int, epsilon: float, min_cosine: float) -> DataFrame:
    directions = principal_directions(vectors.select("id", "vector"), size)
    grid, cells = _grid(directions, epsilon)
    shape = "id bigint, copies bigint, vector array<float>"
    laid = vectors.mapInArrow(grid, f"{shape}, {', '.join(f'{c} int' for c in cells)}")
    ordered = laid.repartitionByRange(*cells, "id").sortWithinPartitions(*cells, "id")
    packed = ordered.select("id", "copies", "vector").mapInArrow(
        _blocks(directions), "block bigint, low array<double>, high array<double>, ids binary, copies binary, vectors binary").checkpoint()
    # boxes that share no cell along the first direction, nor touch neighbouring cells, lie apart
    cell = lambda column: F.floor(F.element_at(column, 1) / epsilon)
    boxes = packed.select("block", "low", "high")
    near = boxes.withColumn("cell", F.explode(F.sequence(cell("low") - 1, cell("high") + 1))).join(
        boxes.select(F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"),
                     F.explode(F.sequence(cell("low"), cell("high"))).alias("cell")), "cell")
    gaps = F.zip_with(F.zip_with("low", "other_high", lambda a, b: a - b), F.zip_with("other_low", "high", lambda a, b: a - b),
                      lambda a, b: F.greatest(a, b, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g) > epsilon * epsilon * (1 + 1e-9)
    pairs = near.where((F.col("block") <= F.col("other")) & ~apart).select("block", "other").distinct()
    payload = ["ids", "copies", "vectors"]
    joined = (pairs.join(packed.select("block", *payload), "block")
              .join(packed.select(F.col("block").alias("other"), *(F.col(c).alias(f"other_{c}") for c in payload)), "other"))
    return joined.mapInArrow(_compare(directions, epsilon, min_cosine), "a bigint, n bigint, b bigint")
