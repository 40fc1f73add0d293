"""Materialising an intermediate result in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from recordflow.session import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to ``spark.checkpoint.dir`` and read it back.

    Used where a plan needs the same intermediate result twice (a cut value
    and the rows it filters, a per-chunk summary and the rows it is joined
    to): the input is scanned and parsed once instead of once per use, and the
    lineage after this point is one step deep, so a lost executor only costs
    re-reading the written table.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Like :func:`materialize`, but compressed and columnar: later steps read
    only the columns they use, and joins see the table's true size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
