"""Clustering vectors around centroids with a vector approximation file.

Beside each vector stands its approximation: for every dimension the number of
one of 64 cells, six bits that tell between which two values the component lies.
For a set of centroids, small tables hold the least and the greatest squared
distance that a component in each cell adds.  Summed over the cells of a vector
they give an interval for its distance to every centroid.  The vector itself is
only fetched for those centroids whose intervals overlap the nearest one.

With ``x`` and ``c`` taken from a common middle, ``(x - c)**2`` is ``x**2``, the
same for all centroids, and ``c**2 - 2*c*x``.  The intervals leave out the first
part, which makes them far narrower: it would differ within a cell, too.

All sums are of integers, so results don't depend on how the rows are dealt out.
Rounds pass over the saved table without any shuffle; tasks hand on sums alone.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.lineage import save

#: Cells of each dimension.
CELLS = 64
#: Components must stay below this, so that squared distances fit in 64 bits.
_LIMIT = 1 << 27

_VECTORS_DDL = "vec_id bigint, cells binary, vector binary"


def _whole_vectors(batch: pa.RecordBatch, dims: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and integer components of the batch's usable rows ``vec_id, embedding``."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), dims))
    # nulls become NaN
    values = np.floor(batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims) * scale)
    usable = (np.abs(values) < _LIMIT).all(axis=1)
    return batch.column(0).filter(pa.array(usable)), values[usable].astype(np.int64)


def _cell_edges(vectors: DataFrame, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Least and greatest component of each dimension's cells; None without any vector.

    Cells are narrow where normally distributed components are dense, so that they lie in narrow ones on average.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = _whole_vectors(batch, dims, scale)
            if len(rows):
                exact = rows.astype(np.float64)
                yield pa.RecordBatch.from_pydict({
                    "dim": np.arange(dims), "n": np.full(dims, len(rows)), "total": exact.sum(0), "squares": (exact**2).sum(0),
                    "least": rows.min(0), "most": rows.max(0)})

    measured = vectors.mapInArrow(measure, "dim bigint, n bigint, total double, squares double, least bigint, most bigint")
    found = measured.groupBy("dim").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("least"), F.max("most")).orderBy("dim").collect()
    if not found:
        return None
    _, n, total, squares, least, most = np.array(found).T
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean**2, 0))
    quantiles = np.array([NormalDist(sigma=3**0.5).inv_cdf(i / CELLS) for i in range(1, CELLS)])
    cuts = np.clip(np.ceil(mean[:, None] + spread[:, None] * quantiles), least[:, None], most[:, None] + 1).astype(np.int64)
    return np.column_stack([least.astype(np.int64), cuts]), np.column_stack([cuts - 1, most.astype(np.int64)])


def _approximated(vectors: DataFrame, dims: int, scale: int, low: np.ndarray) -> DataFrame:
    """``vec_id, cells, vector``: every usable vector with its approximation."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = _whole_vectors(batch, dims, scale)
            cells = np.zeros(rows.shape, np.uint8)
            for d in range(dims):
                cells[:, d] = np.searchsorted(low[d, 1:], rows[:, d], "right")
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids, "cells": [c.tobytes() for c in cells], "vector": [v.tobytes() for v in rows.astype("<i4")]})

    return vectors.mapInArrow(pack, _VECTORS_DDL)


def distance_tables(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For every dimension and cell, what a component there adds to the distance to each centroid.

    The last axis has the least values for all centroids, then the greatest.
    """
    middle = low[:, CELLS // 2, None]
    centres = (centroids.T - middle)[:, None, :]
    ends = [centres**2 - 2 * centres * (edge - middle)[:, :, None] for edge in (low, high)]
    return np.concatenate([np.minimum(*ends), np.maximum(*ends)], axis=2)


def nearest_centroids(cells: np.ndarray, vectors: np.ndarray, tables: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest centroid of each vector, the first of several, and how many distances took the vector itself."""
    bounds = np.zeros((len(cells), 2 * len(centroids)), np.int64)
    for d, table in enumerate(tables):
        bounds += table[cells[:, d]]
    least, most = bounds[:, :len(centroids)], bounds[:, len(centroids):]
    within = least <= most.min(axis=1, keepdims=True)
    unsure = within & (within.sum(axis=1, keepdims=True) > 1)
    distances = np.where(within, 0, np.iinfo(np.int64).max)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(unsure[:, c])
        distances[rows, c] = ((vectors[rows] - centroid) ** 2).sum(axis=1)
    return distances.argmin(axis=1), int(unsure.sum())


def _rows(batch: pa.RecordBatch, column: str, dtype: str) -> np.ndarray:
    data = batch.column(column).to_pylist()
    return np.frombuffer(b"".join(data), dtype).reshape(len(data), -1)


def _first_centroids(packed: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[str, bytes]] = []
        for batch in batches:
            ids = ("" if i is None else i for i in batch.column("vec_id").to_pylist())
            hashes = (hashlib.sha256(f"{seed}:{i}".encode()).hexdigest() for i in ids)
            best = heapq.nsmallest(count, [*best, *zip(hashes, batch.column("vector").to_pylist(), strict=True)])
        yield pa.RecordBatch.from_pydict({"hash": pa.array([h for h, _ in best], pa.string()), "vector": pa.array([v for _, v in best], pa.binary())})

    chosen = packed.select("vec_id", "vector").mapInArrow(smallest, "hash string, vector binary").orderBy("hash", "vector").limit(count).collect()
    return np.array([np.frombuffer(r.vector, "<i4") for r in chosen], np.int64)


def cluster_vectors(vectors: DataFrame, count: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every usable row of ``vectors(vec_id, embedding)``, and the centroids.

    Components are taken times ``scale`` and rounded down to integers; centroids
    and squared distances refer to these.  ``count`` vectors start as centroids,
    chosen by a hash of ``seed`` and their ids (a null id counts as empty text).
    In each round every vector goes to its nearest centroid, the first of
    several, and centroids move to the rounded-down means of what they got;
    those that got nothing stay.

    Vectors are left out if they are null, don't have ``dims`` components, or
    hold one that is null, not finite or, times ``scale``, 2**27 or more.
    Repeated rows count each time.  With fewer than ``count`` vectors all of
    them are centroids; without any, both results are empty.
    """
    vectors = vectors.select("vec_id", "embedding")
    edges = _cell_edges(vectors, dims, scale)
    if edges is None:
        return vectors.sparkSession.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), np.zeros((0, dims), np.int64)
    packed = save(_approximated(vectors, dims, scale, edges[0]))
    centroids = _first_centroids(packed, count, seed)

    for _ in range(rounds):
        tables, current = distance_tables(*edges, centroids), centroids

        def add(batches: Iterator[pa.RecordBatch], tables=tables, current=current) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros_like(current), np.zeros(len(current), np.int64)
            for batch in batches:
                rows = _rows(batch, "vector", "<i4")
                nearest, _ = nearest_centroids(_rows(batch, "cells", "u1"), rows, tables, current)
                sizes += np.bincount(nearest, minlength=len(current))
                for c in np.unique(nearest):
                    sums[c] += rows[nearest == c].sum(axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "cluster": np.repeat(np.arange(len(current)), dims), "dim": np.tile(np.arange(dims), len(current)),
                "n": np.repeat(sizes, dims), "total": sums.ravel()})

        added = packed.select("cells", "vector").mapInArrow(add, "cluster bigint, dim bigint, n bigint, total bigint")
        centroids = current.copy()
        for r in added.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
            centroids[r.cluster, r.dim] = r.total // r.n

    tables = distance_tables(*edges, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch, "vector", "<i4")
            nearest, _ = nearest_centroids(_rows(batch, "cells", "u1"), rows, tables, centroids)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "cluster": pa.array(nearest, pa.int32()), "distance": ((rows - centroids[nearest]) ** 2).sum(axis=1)})

    return packed.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and distance of each embedding, with the inertia of its cluster and of all, and a checksum of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    found = save(found)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each centroid
    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    about = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(text.encode()).hexdigest()) for c, text in enumerate(texts)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(*found.columns, *about.columns[1:])
