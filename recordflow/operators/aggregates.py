"""Grouped aggregates shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, *keys: str, out: str = "n") -> DataFrame:
    """64-bit count of rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per key; partial sums are combined before the shuffle."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def merge_totals(partials: list[DataFrame], key: str, *totals: str) -> DataFrame:
    """Roll partial totals with the same schema into one row per key.

    Partial totals have the schema of the result, so they can be merged again:
    merging per-batch totals equals aggregating all batches at once.
    """
    stacked = reduce(DataFrame.unionByName, partials)
    return stacked.groupBy(key).agg(*(F.sum(t).alias(t) for t in totals or ("total",)))


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncated toward zero (-7 div 2 is -3); null when ``b`` is 0."""
    return F.call_function("div", a.cast("bigint"), F.when(b != 0, b.cast("bigint")))


def truncated_mean(value: str) -> tuple[Column, Column]:
    """Aggregate pair (count, mean truncated toward zero) of ``value``."""
    n = F.count(F.col(value))
    return n, int_div(F.sum(F.col(value).cast("bigint")), n)
