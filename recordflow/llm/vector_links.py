"""Near-duplicate vectors: pairs of equal label with a cosine at or above a threshold.

Vectors are turned so that their leading dimensions hold most of their length
(the principal axes of all vectors).  Blocks are compared tile by tile over
these dimensions first; what the rest can add to a pair's product is at most the
product of both remaining lengths.  Once few pairs can still reach the
threshold, only those are computed in full, from the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.vector_blocks import blocks, is_finite, read_block, slices
from recordflow.operators.graph import connected_components
from recordflow.operators.lineage import save

#: Slack for rounding in the turned vectors.
_SLACK = 1e-9


def _principal_axes(packed: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes by falling share of all unit vectors' squares."""
    ddl = "size bigint, squares binary"

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for row in (r for b in batches for r in b.to_pylist()):
            _, _, x = read_block(row)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            sums[x.shape[1]] = sums.get(x.shape[1], 0) + x.T @ x
        yield pa.RecordBatch.from_pydict({"size": pa.array(list(sums), pa.int64()),
                                          "squares": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    def add(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(s) for t in tables for s in t.column("squares").to_pylist())
        yield pa.RecordBatch.from_pydict({"size": [key[0].as_py()], "squares": [total.tobytes()]})

    rows = packed.mapInArrow(squares, ddl).groupBy("size").applyInArrow(add, ddl).collect()
    return {r["size"]: np.linalg.eigh(np.frombuffer(r["squares"]).reshape(r["size"], -1))[1][:, ::-1] for r in rows}


def close_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` whose cosine is at least ``least``."""
    lengths = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    a, b = (x / lengths[0][:, None]) @ axes, (y / lengths[1][:, None]) @ axes
    rest_a, rest_b = (np.sqrt(np.cumsum((v * v)[:, ::-1], axis=1)[:, ::-1]) for v in (a, b))
    products, size, at, to = np.zeros((len(x), len(y))), x.shape[1], 0, 8
    while True:
        products += a[:, at:to] @ b[:, at:to].T
        if to >= size:
            i, j = np.nonzero(products >= least - _SLACK)
            break
        reach = products + np.outer(rest_a[:, to], rest_b[:, to]) >= least - _SLACK
        if np.count_nonzero(reach) * 50 < reach.size:
            i, j = np.nonzero(reach)
            break
        at, to = to, 2 * to
    sure = np.zeros(len(i), bool)
    for k in range(0, len(i), 1 << 16):
        p, q = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        sure[k:k + (1 << 16)] = np.einsum("nd,nd->n", x[p], y[q]) / (lengths[0][p] * lengths[1][q]) >= least
    return i[sure], j[sure]


def _smallest_linked(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the first node that the links i-j connect it with."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, label, embedding)``.

    Two vectors link when their labels are equal and not null and their cosine
    in double precision is at least ``least``.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest ``vec_id`` that
    links reach, ``kept`` marks it.  Vectors that are null, empty, zero or hold a
    null or a non-finite number link with nothing; so do vectors of different
    lengths, and rows without an id.  Ids must be unique.  Equal vectors are
    compared once.  Further columns are ignored.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = save(vectors.withColumn("part", F.when(sound, F.concat_ws("/", F.size("embedding"), "label"))))
    groups = save(rows.where("part is not null").groupBy("part", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")))
    packed = save(blocks(groups.withColumnRenamed("embedding", "vector")))
    axes = _principal_axes(packed)

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        held = sorted(table.to_pylist(), key=lambda r: r["block"])
        (ids, weights, x), (other_ids, other_weights, y) = read_block(held[0]), read_block(held[-1])
        found = [(part.start + i, j) for part in slices(len(x)) for i, j in [close_pairs(x[part], y, axes[x.shape[1]], least)]]
        i, j = (np.concatenate(side) for side in zip(*found, strict=True))
        if len(held) == 1:
            i, j = i[i != j], j[i != j]
            links = np.bincount(i, weights[j], len(ids))
        else:
            links = np.concatenate([np.bincount(i, other_weights[j], len(ids)), np.bincount(j, weights[i], len(other_ids))])
            j = j + len(ids)
            ids = np.concatenate([ids, other_ids])
        some = np.flatnonzero(links)
        root = ids[_smallest_linked(len(ids), i, j)]
        return pa.table({"src": ids[some], "dst": root[some], "links": links[some].astype(np.int64)})

    sizes = packed.groupBy("part").agg(F.max("block").alias("_last"))
    tiles = packed.join(sizes, "part").withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_last")))).drop("_last")
    tiles = tiles.withColumns({"_low": F.least("block", "_other"), "_high": F.greatest("block", "_other")})
    found = save(tiles.groupBy("part", "_low", "_high").applyInArrow(compare, "src bigint, dst bigint, links bigint"))

    links = found.groupBy("src").agg(F.sum("links").alias("_links")).withColumnRenamed("src", "id")
    components = connected_components(found).withColumnRenamed("node", "id")
    known = groups.join(links, "id", "left").join(components, "id", "left").select(
        F.col("part").alias("_part"), F.col("embedding").alias("_embedding"),
        (F.coalesce("_links", F.lit(0)) + F.col("weight") - 1).alias("_links"), F.coalesce("component", "id").alias("_component"))
    own = rows.join(known, (F.col("part") == F.col("_part")) & (F.col("embedding") == F.col("_embedding")), "left")
    return own.select(
        "vec_id", F.coalesce("_links", F.lit(0)).alias("n_links"), F.coalesce("_component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.93 within their label."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
