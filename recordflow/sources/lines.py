"""Line-oriented inputs: tables of (file, byte_offset, value) and raw text files.

A line table holds one row per line of a text file, with the file's path and
the line's byte offset.  ``(file, byte_offset)`` identifies a line, so copies
of a row stored twice collapse on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.text import decode_bytes
from recordflow.operators.lineage import materialize
from recordflow.session import enable_legacy_charsets
from recordflow.sources.folders import load_text_folder

# Byte span of one numbering chunk: lines of a file are numbered within
# chunks of this many bytes, so one huge file is spread over many tasks.
CHUNK_BYTES = 1 << 26


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _number_raw_lines(raw: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines read from text files, counting from 0 in each file.

    The text source exposes no line offset, but within one input split the
    rows keep their order and ``monotonically_increasing_id`` is consecutive.
    The scan is materialised once with the split's start and the row id; a
    small per-(file, split) table of row counts then gives each split's first
    line number.  No task sees more than one split.
    """
    scanned = materialize(raw.select(
        "*",
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    ))
    blocks = scanned.groupBy("file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = scanned.join(starts, ["file", "_block"]).withColumn(
        "line_no", F.col("_before") + F.col("_id") - F.col("_first")
    )
    return numbered.drop("_block", "_id", "_first", "_before", "_metadata")


def read_text_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``: ``file, value[, line_no]``.

    LF, CR and CRLF end a line; blank lines are kept.  With ``numbered`` each
    line also gets its 0-based place in its file (line 0 is the header).
    """
    raw = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    if not numbered:
        return raw
    return _number_raw_lines(raw.select("*", "_metadata"))


def read_job_lines(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """The parquet line table at ``path`` or, with ``text``, all text files in the folder there as a line table.

    Text files may be UTF-8 or GBK, each by itself; see :func:`load_text_folder`.
    """
    return load_text_folder(spark, path).drop("encoding") if text else spark.read.parquet(path)


def read_encoded_lines(spark: SparkSession, path: str, encoding: str = "GBK",
                       numbered: bool = False) -> DataFrame:
    """Lines of legacy-charset text files decoded to Unicode: ``file, value[, line_no]``.

    The text source keeps the raw bytes of each line, so decoding afterwards
    turns every bad byte sequence into U+FFFD instead of failing.
    """
    enable_legacy_charsets(spark)
    raw = spark.read.format("text").load(path).select(
        F.col("_metadata.file_path").alias("file"),
        decode_bytes(F.col("value").cast("binary"), encoding).alias("value"),
        "_metadata",
    )
    if not numbered:
        return raw.drop("_metadata")
    return _number_raw_lines(raw)


def skip_header(lines: DataFrame, offset: str = "byte_offset") -> DataFrame:
    """Drop each file's first line (byte offset 0), whatever it holds."""
    return lines.where(F.col(offset) > 0)


def decode_line_table(lines: DataFrame, encoding: str = "GBK", value: str = "value",
                      out: str = "text") -> DataFrame:
    """Add ``out``, the ``value`` bytes decoded with ``encoding`` (bad bytes as U+FFFD); text stays as it is."""
    if lines.schema[value].dataType.typeName() == "string":
        return lines.withColumn(out, F.col(value))
    enable_legacy_charsets(lines.sparkSession)
    return lines.withColumn(out, decode_bytes(F.col(value), encoding))


def number_lines(lines: DataFrame, file: str = "file", offset: str = "byte_offset",
                 out: str = "line_no", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Number each file's lines from zero in byte-offset order; one row per line.

    ``line_no`` is the number of distinct lines of the same file at a smaller
    byte offset; copies of a row collapse to one.  The work is spread by
    byte range: rows are shuffled once by (file, chunk), each chunk is
    numbered locally, and a small per-chunk count table (computed from the
    key columns only) supplies the number of lines in the file's earlier
    chunks.  No task ever holds more than one
    chunk of one file.
    """
    chunked = lines.withColumn("_chunk", F.floor(F.col(offset) / F.lit(chunk_bytes)))
    spread = chunked.repartition(file, "_chunk")
    # copies of a row agree in every column; grouping on all of them keeps the
    # (file, chunk) partitioning, so no second shuffle is needed
    unique = spread.distinct()
    # chunk sizes come from the key columns alone: a narrow scan and shuffle
    sizes = chunked.groupBy(file, "_chunk").agg(F.count_distinct(offset).alias("_n"))
    before = Window.partitionBy(file).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        file, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    local = Window.partitionBy(file, "_chunk").orderBy(offset)
    numbered = unique.join(starts, [file, "_chunk"]).withColumn(
        out, F.col("_start") + F.row_number().over(local) - 1
    )
    return numbered.drop("_chunk", "_start")
