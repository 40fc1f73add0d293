"""History of job postings, kept up to date from the full listings that boards export each day.

The history has one row for each stretch of exports in a row that list a posting at
the same salary.  With the days of all exports, these rows tell what each export
listed.  So no listing is kept, and exports can come late or again: a stretch
that a new day falls into is taken apart into its days, that day gives way to
what the new export lists, and neighbours that fit together become one stretch.
All other stretches stay whole, so a new day costs work in proportion to the
history, not to all exports so far.

A delivery counts once its version of the history is complete; what an
interrupted one left is ignored and overwritten by the retry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.text import decode_bytes, split_lines
from recordflow.operators.lineage import save
from recordflow.plans.postings import SALARY_FIELD
from recordflow.session import checkpoint_dir, enable_legacy_charsets
from recordflow.sources.lines import read_table
from recordflow.streaming.tables import latest_version, write_version

EXPORTS_TABLE = "posting_exports"
STRETCHES_SCHEMA = "board string, posting string, salary string, first_day date, last_day date, listed boolean"
EXPORTS_SCHEMA = "board string, days array<date>"

#: The board's folder and the day at the end of an export's path.
_EXPORT_PATH = "([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*\\z"


def _exports(files: DataFrame) -> DataFrame:
    """The files that are exports, with ``board`` and ``day``; empty ones are failed exports and left out."""
    day = F.regexp_extract("path", _EXPORT_PATH, 2).try_cast("date")
    return files.where("length > 0").withColumns({"board": F.regexp_extract("path", _EXPORT_PATH, 1), "day": day}).where("day is not null")


def export_lines(files: DataFrame) -> DataFrame:
    """``path, board, day, line_no, unused, posting, salary``: all lines of exports but each file's first.

    A file is UTF-8 if all of it is valid, else GBK.  A line with too few fields
    has no ``salary``; its text is in ``unused``.
    """
    enable_legacy_charsets(files.sparkSession)
    content = F.col("content")
    text = F.when(F.is_valid_utf8(content.cast("string")), content.cast("string")).otherwise(decode_bytes(content, "GBK"))
    lines = _exports(files).select("path", "board", "day", F.posexplode(split_lines(text)).alias("line_no", "line")).where("line_no > 0")
    fields = F.array(F.struct(F.split(F.translate("line", '"', ""), ",", -1).alias("_fields")))
    salary = F.get("_fields", F.lit(SALARY_FIELD))
    return lines.select("*", F.inline(fields)).select(
        "path", "board", "day", "line_no", F.when(salary.isNull(), F.col("line")).alias("unused"), F.get("_fields", F.lit(0)).alias("posting"), salary.alias("salary"))


def _within(day: Column) -> Column:
    return day.between(F.col("first_day"), F.col("last_day"))


def updated(stretches: DataFrame, exports: DataFrame, listings: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history and the days of its exports after new ones.

    ``stretches`` and ``exports`` are the history so far.  ``new(board, day)`` names
    the exports to add or replace, ``listings(board, day, posting, salary)`` what
    they list, a posting once each.  A board has one row of days, as many as it has exported.
    """
    added = new.groupBy("board").agg(F.collect_set("day").alias("_new"))
    none = F.array().cast("array<date>")
    days = save(exports.join(added, "board", "full").select(
        "board", F.array_sort(F.array_union(F.coalesce("days", none), F.coalesce("_new", none))).alias("days"), F.coalesce("_new", none).alias("_new")))

    known = stretches.drop("listed").join(days, "board").withColumn("_cut", F.exists("_new", _within))
    left = F.filter("days", lambda day: _within(day) & ~F.array_contains("_new", day))
    spans = F.when(F.col("_cut"), F.transform(left, lambda day: F.struct(day.alias("first_day"), day.alias("last_day")))).otherwise(
        F.array(F.struct("first_day", "last_day")))
    pieces = known.select("board", "posting", "salary", F.inline(spans)).unionByName(
        listings.select("board", "posting", "salary", F.col("day").alias("first_day"), F.col("day").alias("last_day")))

    placed = pieces.join(days.drop("_new"), "board").select(
        "board", "posting", "salary", "first_day", "last_day", F.size("days").alias("_exports"),
        F.array_position("days", F.col("first_day")).alias("_from"), F.array_position("days", F.col("last_day")).alias("_to"))
    in_order = Window.partitionBy("board", "posting").orderBy("_from")
    goes_on = (F.lag("salary").over(in_order) == F.col("salary")) & (F.lag("_to").over(in_order) + 1 == F.col("_from"))
    numbered = placed.withColumn("_begins", F.when(goes_on, 0).otherwise(1)).withColumn("_stretch", F.sum("_begins").over(in_order))
    joined = numbered.groupBy("board", "posting", "_stretch", "salary").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), (F.max("_to") == F.max("_exports")).alias("listed"))
    return joined.drop("_stretch"), days.drop("_new")


def _version(spark: SparkSession, store: str, table: str, schema: str, version: int | None) -> DataFrame:
    return spark.createDataFrame([], schema) if version is None else spark.read.schema(schema).parquet(f"{store}/{table}/version={version}")


def add_exports(files: DataFrame, store: str) -> None:
    """Add exports ``path, modification_time, length, content`` to the history in ``store``.

    An export replaces an earlier one of its board and day; of several in
    ``files``, the one changed last counts.  If a file lists a posting more than
    once, its last line counts.  Lines with too few fields go to ``rejects``.
    """
    spark = files.sparkSession
    last = latest_version(spark, f"{store}/stretches")
    version = 0 if last is None else last + 1
    # No contents are read for this.
    new = save(_exports(files).groupBy("board", "day").agg(F.max(F.struct("modification_time", "path"))["path"].alias("path")))
    lines = save(export_lines(files).join(new, ["board", "day", "path"]))
    write_version(lines.where("salary is null").select("path", "line_no", F.col("unused").alias("line")), f"{store}/rejects", version)
    listings = lines.where("salary is not null").groupBy("board", "day", "posting").agg(F.max_by("salary", "line_no").alias("salary"))
    stretches, exports = updated(
        _version(spark, store, "stretches", STRETCHES_SCHEMA, last), _version(spark, store, "exports", EXPORTS_SCHEMA, last), listings, new)
    write_version(exports, f"{store}/exports", version)
    write_version(stretches, f"{store}/stretches", version)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """``board, posting, salary, first_day, last_day, listed``: the newest complete history in ``store``.

    ``listed`` tells whether the board's latest export still has the posting at this salary.
    """
    return _version(spark, store, "stretches", STRETCHES_SCHEMA, latest_version(spark, f"{store}/stretches"))


def run_posting_history(spark: SparkSession, input_path: str, store: str, text: bool = False) -> DataFrame:
    """Job: add the exports in a Parquet table of files or, with ``text``, all files below a folder to ``store``."""
    if text:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(input_path)
        files = files.withColumnRenamed("modificationTime", "modification_time")
    else:
        files = spark.read.parquet(input_path)
    add_exports(files, store)
    return read_history(spark, store)


def posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each posting was listed and at which salary, from all exports."""
    store = f"{checkpoint_dir(spark)}/posting_history/{uuid.uuid4().hex}"
    add_exports(read_table(spark, tables_dir, EXPORTS_TABLE), store)
    return read_history(spark, store)
