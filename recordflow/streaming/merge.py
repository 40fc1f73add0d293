"""Roll-up of daily partial traffic totals into running totals.

Each collection day (the ``dt=`` date of a log file's path) is counted by itself.
A merge takes any number of days, writes their partial totals per phone from one
pass over the log, and then a new version of the running totals by upsert:

    running(v) = running(v-1) + partials(v) - what these days had in earlier versions

so it costs work in proportion to the running table plus the days that it merges,
and merging a day again replaces its earlier contribution instead of adding to
it.  A merge counts once its version of the running totals is complete; what an
interrupted one left is ignored and overwritten by the retry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.aggregates import merge_totals
from recordflow.plans.traffic import TRAFFIC_TABLE, collection_day, valid_lines
from recordflow.session import checkpoint_dir
from recordflow.sources.lines import read_table
from recordflow.streaming.tables import completed_versions, read_latest, write_version

TOTALS_SCHEMA = "phone string, total bigint, lines bigint"
PARTIALS_SCHEMA = f"day string, version int, {TOTALS_SCHEMA}"
DAYS_SCHEMA = "day string, version int"
#: Stands for the day of files whose path has no date.
UNDATED = "none"


def _day() -> Column:
    return F.coalesce(collection_day().cast("string"), F.lit(UNDATED))


def merge_days(lines: DataFrame, store: str, days: list[str] | None = None) -> None:
    """Upsert the partial totals of all collection days in ``lines`` into ``store``.

    With ``days`` (``YYYY-MM-DD``) only those are merged, also if no line is left
    of them.  Lines of files without a date are a day of their own, `UNDATED`.
    """
    spark = lines.sparkSession
    done = completed_versions(spark, f"{store}/running")
    version = done[-1] + 1 if done else 0
    if days is not None:
        lines = lines.where(_day().isin(days))
    counted = valid_lines(lines, "phone", "total").groupBy(_day().alias("day"), F.lit(version).alias("version"), "phone")
    write_version(counted.agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("lines")), f"{store}/partials", version)

    def partials(versions: list[int]) -> DataFrame:
        return spark.read.schema(PARTIALS_SCHEMA).parquet(*[f"{store}/partials/version={v}" for v in versions])

    merged = partials([version]).select("day").distinct() if days is None else spark.createDataFrame([(d,) for d in days], "day string")
    write_version(merged.withColumn("version", F.lit(version)), f"{store}/days", version)
    parts = [partials([version])]
    if done:
        parts.append(read_latest(spark, f"{store}/running", TOTALS_SCHEMA, before=version))
        known = spark.read.schema(DAYS_SCHEMA).parquet(*[f"{store}/days/version={v}" for v in done])
        last = known.join(merged, "day", "left_semi").groupBy("day").agg(F.max("version").alias("version"))
        versions = [r.version for r in last.select("version").distinct().collect()]  # one per day at most
        if versions:
            replaced = partials(versions).join(last, ["day", "version"])
            parts.append(replaced.select("phone", (-F.col("total")).alias("total"), (-F.col("lines")).alias("lines")))
    running = merge_totals([p.select("phone", "total", "lines") for p in parts], "phone", "total", "lines")
    write_version(running.where("lines != 0"), f"{store}/running", version)


def merge_day(lines: DataFrame, day: str, store: str) -> None:
    """Upsert the partial totals of collection day ``day`` alone."""
    merge_days(lines, store, [day])


def running_totals(spark: SparkSession, store: str) -> DataFrame:
    """``phone, total``: the newest complete running totals of ``store``."""
    return read_latest(spark, f"{store}/running", TOTALS_SCHEMA).select("phone", "total")


def traffic_totals_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every collection day of the traffic log into a fresh store."""
    store = f"{checkpoint_dir(spark)}/traffic_totals_merge/{uuid.uuid4().hex}"
    merge_days(read_table(spark, tables_dir, TRAFFIC_TABLE), store)
    return running_totals(spark, store)
