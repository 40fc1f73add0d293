"""Finding the integers that several batches have in common, or one batch has twice.

Each batch deals its distinct values into buckets and sends every bucket a sorted,
packed array.  A bucket answers each batch with those of its values that are
shared.  A value in a third of all rows is thus one number from each batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VALUES_DDL = "_bucket bigint, _batch bigint, hashes binary"
VALUES = pa.schema([("_bucket", pa.int64()), ("_batch", pa.int64()), ("hashes", pa.binary())])


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as differences, all lowest bytes first: zeros end up in runs that compress."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack_sorted(data: bytes, dtype: type) -> np.ndarray:
    """The values that `pack_sorted` packed."""
    size = np.dtype(dtype).itemsize
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()
    return np.cumsum(steps, dtype=dtype)


def _grouped(values: np.ndarray, flag_bits: int) -> np.ndarray:
    """Sorted values without repeats of what stands above the flags; flags are joined, bit 0 marks repeats."""
    if not len(values):
        return values
    values = np.sort(values)
    bits = values.dtype.type(flag_bits)
    begins = np.flatnonzero(np.diff(values >> bits, prepend=~(values[0] >> bits)) != 0)
    joined = np.bitwise_or.reduceat(values, begins)
    return joined | (np.diff(begins, append=len(values)) > 1).astype(values.dtype)


def dealt(batch: int, buckets: np.ndarray, values: np.ndarray, flag_bits: int) -> pa.Table:
    """One row per bucket with its distinct values."""
    order = np.argsort(buckets, kind="stable")
    buckets, values = buckets[order], values[order]
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
    rows = [pack_sorted(_grouped(part, flag_bits)) for part in np.split(values, cuts[1:])] if len(cuts) else []
    return pa.table([buckets[cuts], np.full(len(cuts), batch), pa.array(rows, pa.binary())], schema=VALUES)


def _shared(dtype: type, flag_bits: int, wanted: int) -> Callable[[pa.Table], pa.Table]:
    """Answers each batch of a bucket with its values that have all ``wanted`` flags when joined over batches."""

    def answer(table: pa.Table) -> pa.Table:
        own = [unpack_sorted(x, dtype) for x in table.column("hashes").to_pylist()]
        bits, flags = dtype(flag_bits), dtype(wanted)
        joined = _grouped(np.concatenate(own), flag_bits)
        shared = joined[(joined & flags) == flags] >> bits
        found = [values[_among(values >> bits, shared)] >> bits for values in own]
        some = np.array([len(values) > 0 for values in found])
        hashes = pa.array([pack_sorted(values) for values in found if len(values)], pa.binary())
        return pa.table([*(table.column(c).filter(pa.array(some)) for c in ("_bucket", "_batch")), hashes], schema=VALUES)

    return answer


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def marked(answers: pa.Table, buckets: np.ndarray, values: np.ndarray, dtype: type) -> np.ndarray:
    """Which of a batch's values are in the answers to it."""
    found = np.zeros(len(values), bool)
    order = np.argsort(buckets, kind="stable")
    ordered = buckets[order]
    for bucket, hashes in zip(answers.column("_bucket").to_pylist(), answers.column("hashes").to_pylist(), strict=True):
        own = order[np.searchsorted(ordered, bucket):np.searchsorted(ordered, bucket, "right")]
        found[own] = _among(values[own], unpack_sorted(hashes, dtype))
    return found


def shared_values(hashes: DataFrame, dtype: type, flag_bits: int, wanted: int) -> DataFrame:
    """The buckets' answers to all batches: of each row of `dealt`, the values that have all ``wanted`` flags anywhere."""
    return hashes.groupBy("_bucket").applyInArrow(_shared(dtype, flag_bits, wanted), VALUES_DDL)
