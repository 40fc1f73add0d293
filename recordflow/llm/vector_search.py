"""Exact search for the vectors with the highest inner products.

Vectors become whole numbers, so scores are exact.  Candidates are held column
by column.  A block of queries adds up a few dimensions at a time; what the
others can add or take away is bounded by the product of both remaining lengths.
Candidates that can't come among the first k of any query of the block are taken
out of the columns before the next dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.vector_blocks import block_counts, blocks, is_finite, read_block, slices

#: Up to here double precision holds every whole number.
_EXACT = 2.0 ** 53


def best_candidates(queries: np.ndarray, candidates: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each query with the candidates that may be among its first ``k``, and which candidates these are.

    Both are matrices of whole numbers, a vector per row.  ``own`` marks the
    pairs to leave out; their score is minus infinity.
    """
    size = queries.shape[1]
    if np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * size >= _EXACT:
        exact = [[int(x) for x in row] for row in queries], [[int(x) for x in row] for row in candidates]
        scores = np.array(exact[0], object) @ np.array(exact[1], object).T
        return np.where(own, -np.inf, scores), np.arange(len(candidates))
    columns = np.ascontiguousarray(candidates.T)
    rest_q, rest_c = (np.sqrt(np.cumsum((v * v)[:, ::-1], axis=1)[:, ::-1]) for v in (queries, candidates))
    alive, scores = np.arange(len(candidates)), np.where(own, -np.inf, 0.0)
    for at in range(0, size, 16):
        to = min(at + 16, size)
        scores += queries[:, at:to] @ columns[at:to]
        if to < size and len(alive) > k:
            rest = np.outer(rest_q[:, to], rest_c[alive, to]) * (1 + 1e-9)
            least = np.partition(scores - rest, -k, axis=1)[:, -k]
            stay = (scores + rest >= least[:, None]).any(axis=0)
            alive, scores, columns = alive[stay], scores[:, stay], columns[:, stay]
    return scores, alive


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other vectors with the highest scores.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells which rows
    are queries.  A component x counts as floor(``scale`` * x) in double
    precision, and the score is the inner product of these whole numbers.  Ties
    go to the smaller ``vec_id``.  A query with fewer candidates gets them all.
    Rows without an id and vectors that are null, empty or hold a null or a
    non-finite number take no part; vectors of different lengths don't match.
    Ids must be unique.  Scores must fit in 64 bits.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & is_finite("embedding") & (F.size("embedding") > 0)).select(
        F.size("embedding").cast("string").alias("part"), F.col("vec_id").alias("id"), F.lit(0).cast("bigint").alias("weight"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("_asks"),
    )
    asked, offered = rows.where("_asks").drop("_asks"), rows.drop("_asks")

    def search(key: tuple[pa.Scalar, ...], asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(offered):
            (query_ids, _, q), (ids, _, c) = read_block(asked.to_pylist()[0]), read_block(offered.to_pylist()[0])
            order = np.argsort(ids)
            ids, c = ids[order], c[order]
            for part in slices(len(q)):
                scores, alive = best_candidates(q[part], c, k, query_ids[part, None] == ids[None, :])
                first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                for query, row, best in zip(query_ids[part].tolist(), scores, first, strict=True):
                    best = [n for n in best if row[n] != -np.inf]
                    found["query_id"] += [query] * len(best)
                    found["vec_id"] += ids[alive[best]].tolist()
                    found["score"] += [int(row[n]) for n in best]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    def paired(own: DataFrame, name: str, other: DataFrame, other_name: str) -> DataFrame:
        """The blocks of rows, each once for every block of the other side."""
        return blocks(own).join(block_counts(other), "part").withColumnRenamed("block", name).withColumn(
            other_name, F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")

    keys = ("part", "_asked", "_offered")
    left, right = paired(asked, "_asked", offered, "_offered"), paired(offered, "_offered", asked, "_asked")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for those whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
