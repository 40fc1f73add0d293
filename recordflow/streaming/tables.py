"""Small helpers for versioned tables kept in a folder.

Streaming jobs keep their results as parquet folders written once per
micro-batch: ``<table>/batch=<id>`` for append-only data and
``<table>/version=<id>`` for keyed tables rewritten by upsert.  A replayed
micro-batch rewrites exactly the folder it wrote before, so replays after a
failure are idempotent, and a reader always picks the newest complete
version (one with Spark's ``_SUCCESS`` marker).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_fs(spark: SparkSession, path: str):
    """The JVM gateway, the Hadoop file system holding ``path`` and ``path`` as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def completed_versions(spark: SparkSession, table: str, kind: str = "version") -> list[int]:
    """Ids of the committed ``kind=<id>`` folders of ``table``, ascending."""
    jvm, fs, hpath = hadoop_fs(spark, table)
    if not fs.exists(hpath):
        return []
    found = []
    for st in fs.listStatus(hpath):
        m = re.fullmatch(rf"{kind}=(\d+)", st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Newest committed version id of ``table`` (below ``before`` when given)."""
    ids = [v for v in completed_versions(spark, table) if before is None or v < before]
    return ids[-1] if ids else None


def read_latest(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed version of ``table``, or an empty frame of ``schema``."""
    v = latest_version(spark, table, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/version={v}")


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as version ``version`` of ``table``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/version={version}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of an append-only ``table``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_batch(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """Micro-batch ``batch_id`` of an append-only ``table``."""
    return spark.read.schema(schema).parquet(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed micro-batches of an append-only ``table``."""
    ids = completed_versions(spark, table, "batch")
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/batch={i}" for i in ids])


def _committed_between(spark: SparkSession, table: str, low: int | None, high: int) -> list[int]:
    return [i for i in completed_versions(spark, table, "batch")
            if (low is None or i > low) and i <= high]


def append_partial_sum(spark: SparkSession, table: str, schema: str, partial: DataFrame,
                       key: str, value: str, batch_id: int, compact_every: int = 10) -> None:
    """Add micro-batch ``batch_id``'s partial sums to a keyed sum table.

    The partial is written as ``{table}/partials/batch=<id>`` (a replay
    rewrites the same folder), so a micro-batch costs work in proportion to
    its own keys.  Every ``compact_every`` batches the partials since the last
    compaction are folded into ``{table}/compacted/version=<id>``; readers use
    :func:`read_keyed_sum`.
    """
    write_batch(partial, f"{table}/partials", batch_id)
    if (batch_id + 1) % compact_every:
        return
    base_id = latest_version(spark, f"{table}/compacted", before=batch_id)
    base = read_latest(spark, f"{table}/compacted", schema, before=batch_id)
    ids = _committed_between(spark, f"{table}/partials", base_id, batch_id)
    parts = spark.read.schema(schema).parquet(*[f"{table}/partials/batch={i}" for i in ids])
    merged = base.unionByName(parts).groupBy(key).agg(F.sum(value).alias(value))
    write_version(merged, f"{table}/compacted", batch_id)


def read_keyed_sum(spark: SparkSession, table: str, schema: str, key: str, value: str) -> DataFrame:
    """Current sums of a table kept by :func:`append_partial_sum`.

    The newest compaction plus the partials written after it, summed per key.
    """
    base_id = latest_version(spark, f"{table}/compacted")
    base = read_latest(spark, f"{table}/compacted", schema)
    ids = [i for i in completed_versions(spark, f"{table}/partials", "batch")
           if base_id is None or i > base_id]
    if not ids:
        return base
    parts = spark.read.schema(schema).parquet(*[f"{table}/partials/batch={i}" for i in ids])
    return base.unionByName(parts).groupBy(key).agg(F.sum(value).alias(value))
