"""Links between embedding vectors of nearly the same direction, by PCA-ordered tiles.

Unit vectors are rotated to their principal axes, sorted along the first one and packed into
blocks. A tile compares two blocks: the products of the leading dimensions, with the norms of
what remains of both vectors, bound the cosine, so most tiles stop before the last dimensions.
Blocks too far apart for a match never meet. Tiles read both blocks from the stored table and
shuffle no vector, so the disk that this takes grows with the number of vectors alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.operators.components import connected_components
from omniwh.session import stored

BLOCK = 2048
_BLOCKS_PER_FILE = 32
_BLOCK_COLUMNS = ["block", "low", "high", "ids", "copies", "units"]


def _units(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _moments(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _units(batch.column(0), size)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])
    return run


def _first_axis(axis: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = pa.array(_units(batch.column(2), len(axis)) @ axis)
            yield pa.RecordBatch.from_arrays([*batch.columns, place], ["vec_id", "copies", "vector", "place"])
    return run


def _packed(axes: np.ndarray, rows: int):
    """Blocks of at most ``rows`` neighbouring vectors, with the span that they take on the first axis."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, copies, place = (batch.column(c).to_numpy() for c in (0, 1, 3))
            units = _units(batch.column(2), len(axes)) @ axes
            for part in np.array_split(np.arange(len(ids)), -(-len(ids) // rows)) if len(ids) else ():
                values = [block, place[part].min(), place[part].max(), *(v[part].tobytes() for v in (ids, copies, units))]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], _BLOCK_COLUMNS)
                block += 1
    return run


def matches(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` whose products reach the threshold."""
    size, end = x.shape[1], 16
    slack = 1e-6 + 2e-7 * size  # more than single precision can be off
    while True:
        lead = [np.column_stack([v[:, :end], np.sqrt(np.einsum("ij,ij->i", v[:, end:], v[:, end:]))]).astype(np.float32)
                for v in (x, y)]
        near = lead[0] @ lead[1].T >= np.float32(threshold - slack)
        if end >= size or np.count_nonzero(near) * 20 < near.size:
            break
        end *= 2
    i, j = np.divmod(np.flatnonzero(near), len(y))
    keep = [np.einsum("ij,ij->i", x[i[k:k + 100_000]], y[j[k:k + 100_000]]) >= threshold for k in range(0, len(i), 100_000)]
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return i[keep], j[keep]


def _tiles(size: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, second, *data = (column[row] for column in batch.columns)
                ids, copies, units, ids2, copies2, units2 = (
                    np.frombuffer(v.as_buffer(), np.float64 if k % 3 == 2 else np.int64) for k, v in enumerate(data))
                i, j = matches(units.reshape(-1, size), units2.reshape(-1, size), threshold)
                if first == second:
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + len(ids)
                    ids, copies = np.concatenate([ids, ids2]), np.concatenate([copies, copies2])
                if len(i):
                    yield _linked(ids, copies, i, j)
    return run


def _linked(ids: np.ndarray, copies: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """Each linked vector's number of links, and the smallest id that its links in this tile lead to."""
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = ids.copy()
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        if np.array_equal(new, root):
            break
        root = new
    own = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[own], links[own].astype(np.int64), root[own])],
                                      ["vec_id", "links", "root"])


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Two vectors link when their cosine, in double precision, reaches ``threshold``;
    ``component_id`` is the smallest id that links lead to and ``kept`` marks that
    vector. Null and zero vectors, vectors with a null or non-finite component, and rows
    with a null id link with nothing; vectors of different lengths never link. Ids must
    be unique. Equal vectors are compared once for all their copies.
    """
    kind = vectors.select(vector_col).schema[0].dataType.simpleString()
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(
        kind if kind == "array<float>" else "array<double>").alias("vector"))
    limit = F.lit(float("inf"))
    sound = F.coalesce(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < limit))
                       & F.exists("vector", lambda v: v != 0), F.lit(False))
    good = rows.where(sound & F.col("vec_id").isNotNull())
    classes = stored(good.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    found = None
    for size, count in classes.groupBy(F.size("vector")).count().collect():
        own = _links(classes.where(F.size("vector") == size), size, count, threshold)
        found = own if found is None else found.union(own)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    of_class = (classes.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
                       .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                       .select(*_key(), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                               F.coalesce("component", "vec_id").alias("component_id")))
    linked = good.select("vec_id", *_key()).join(of_class, ["key", "key2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~sound | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _key() -> list:
    """128 bits that stand for a vector, so that its copies find their class without moving vectors."""
    return [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("key2")]


def _links(classes: DataFrame, size: int, count: int, threshold: float) -> DataFrame:
    """(vec_id, links, root) per vector and tile in which it has links."""
    sums = classes.select("vector").mapInArrow(_moments(size), "cell long, value double").groupBy("cell").agg(F.sum("value"))
    moments = np.zeros(size * size)
    for cell, value in sums.collect():
        moments[cell] = value
    axes = np.ascontiguousarray(np.linalg.eigh(moments.reshape(size, size))[1][:, ::-1])
    rows = min(BLOCK, 2**19 // size + 1)
    blocks = -(-count // rows)
    # pairs of files are compared at a time: enough of them for every core, each small enough to hold
    files = max(-(-blocks // _BLOCKS_PER_FILE), min(blocks, math.isqrt(8 * classes.sparkSession.sparkContext.defaultParallelism)))
    placed = classes.select("vec_id", "copies", "vector").mapInArrow(
        _first_axis(axes[:, 0]), f"vec_id long, copies long, vector {classes.schema['vector'].dataType.simpleString()}, place double")
    packed = stored(placed.repartitionByRange(files, "place").sortWithinPartitions("place").mapInArrow(
        _packed(axes, rows), "block long, low double, high double, ids binary, copies binary, units binary"), "blocks")
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    a, b = packed.alias("a"), packed.alias("b").hint("shuffle_replicate_nl")
    pairs = a.join(b, F.expr(f"a.block <= b.block and b.low - a.high <= {reach} and a.low - b.high <= {reach}"))
    return pairs.select("a.block", F.col("b.block").alias("block2"), *[
        F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("ids", "copies", "units")]).mapInArrow(
        _tiles(size, threshold), "vec_id long, links long, root long")


def embedding_groups(spark, sf_dir: str) -> DataFrame:
    """Every embedding's number of near-equal vectors and its group."""
    return vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
