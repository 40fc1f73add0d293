"""Session settings the jobs depend on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow legacy charsets such as GBK in ``decode`` and replace bad bytes with U+FFFD.

    Spark 4 rejects non-standard charsets and malformed input by default; the
    job-posting exports are GBK and hold truncated characters, so decoding
    must accept both.  Both flags are runtime SQL settings.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there.  It must be set on the session;
    a machine-local fallback would break on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
