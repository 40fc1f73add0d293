"""Vectors in blocks of bounded size, and pairs of blocks, for work on whole matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors of a block, about.  Each block is sent once for every other one, so larger ones are copied less often.
BLOCK_ROWS = 2048
#: Vectors of a block that are compared with another block at once.
SLICE_ROWS = 512

BLOCKS_DDL = "part string, block bigint, ids binary, weights binary, vectors binary"


def is_finite(vector: str) -> Column:
    """Whether an array of numbers is not null and holds only finite ones."""
    limit = float("inf")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(limit)))
    return F.coalesce(~odd, F.lit(False))


def block_counts(rows: DataFrame) -> DataFrame:
    """``part, _blocks``: how many blocks the rows of each part are dealt to."""
    return rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks"))


def slices(count: int) -> Iterator[slice]:
    """Parts of a block of ``count`` vectors, one after another."""
    return (slice(at, at + SLICE_ROWS) for at in range(0, count, SLICE_ROWS))


def blocks(rows: DataFrame) -> DataFrame:
    """Packs ``rows(part, id, weight, vector)`` into one row per block, numbered from 0 in each part.

    A part's vectors have equal lengths; a large part has as many blocks as its size asks for.
    """

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        ids, weights = (table.column(c).to_numpy().astype("<i8").tobytes() for c in ("id", "weight"))
        return pa.table({"part": [key[0]], "block": [key[1]], "ids": [ids], "weights": [weights],
                         "vectors": [vectors.tobytes()]})

    numbered = rows.join(block_counts(rows), "part").withColumn("block", F.pmod(F.xxhash64("id"), "_blocks")).drop("_blocks")
    return numbered.groupBy("part", "block").applyInArrow(pack, BLOCKS_DDL)


def read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, weights and the matrix of a packed block."""
    ids = np.frombuffer(row["ids"], "<i8")
    return ids, np.frombuffer(row["weights"], "<i8"), np.frombuffer(row["vectors"]).reshape(len(ids), -1)
