"""Text outputs: sorted key-value files, formatted reports and bucketed folders.

Every writer replaces its whole output folder on a rerun (static overwrite),
so stale files or bucket folders of an earlier run never survive.  Sorted
outputs use a range-partitioned sort: part files hold consecutive key ranges
in part-number order, so reading them in name order gives the total order
without funnelling the data through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def key_value_line(key: Column | str, value: Column | str, sep: str = "\t") -> Column:
    """``key<sep>value`` with no quoting; an empty key gives a leading separator."""
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(_text(key), F.lit(sep), _text(value))


def formatted_line(*cols: Column | str, sep: str = " ") -> Column:
    """Fields joined by ``sep``; a null field is written as empty text."""
    parts = [_text(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.concat_ws(sep, *parts)


def write_sorted_lines(df: DataFrame, line: Column, path: str, *order: Column | str,
                       partitions: int | None = None) -> None:
    """Write one text line per row, sorted by ``order``, replacing ``path``."""
    sorted_df = df.repartitionByRange(partitions, *order) if partitions else df.orderBy(*order)
    if partitions:
        sorted_df = sorted_df.sortWithinPartitions(*order)
    (sorted_df.select(line.alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").text(path))


def write_buckets(df: DataFrame, line: Column, path: str, bucket: str, key: str,
                  partitions: int | None = None) -> None:
    """One folder ``bucket=N`` per non-empty bucket, each holding lines sorted by ``key``.

    Rows are range-partitioned on (bucket, key) so a large bucket is written
    by many tasks; file names in part order keep the key order.  A rerun
    replaces every bucket folder, stale ones included.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(n, bucket, key).sortWithinPartitions(bucket, key)
    (ordered.select(F.col(bucket), line.alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(bucket).text(path))


def write_rejects(rejected: DataFrame, output_path: str, rejects_path: str | None = None) -> None:
    """Keep the lines that a job did not use, as Parquet in ``rejects_path``.

    Without one they go to ``_rejects`` in the output just written, where
    readers of the output pass over them and a rerun replaces them with it.
    """
    if rejects_path:
        rejected.write.mode("overwrite").parquet(rejects_path)
    else:
        rejected.write.parquet(f"{output_path}/_rejects")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def write_named_report(df: DataFrame, line: Column, path: str, *order: Column | str,
                       prefix: str = "myout_", shards: int = 1) -> list[str]:
    """Write a sorted report as ``shards`` files named ``prefix`` + five-digit number.

    The rows are range-partitioned into ``shards`` sorted parts and written
    through Spark's commit protocol; the committed part files are then
    renamed in part order.  Returns the report file names.
    """
    spark = df.sparkSession
    parts = df.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    (parts.select(line.alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").text(path))
    jvm, fs, hpath = _hadoop_fs(spark, path)
    written = sorted(
        st.getPath().getName() for st in fs.listStatus(hpath)
        if st.getPath().getName().startswith("part-")
    )
    names = []
    for i, name in enumerate(written):
        target = f"{prefix}{i:05d}"
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(hpath, name), jvm.org.apache.hadoop.fs.Path(hpath, target)):
            raise OSError(f"could not rename {name} to {target} in {path}")
        names.append(target)
    # an empty ranking still gets its first (empty) report file
    if not names:
        fs.create(jvm.org.apache.hadoop.fs.Path(hpath, f"{prefix}00000")).close()
        names.append(f"{prefix}00000")
    return names
