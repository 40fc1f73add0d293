"""Folder-tree jobs: file inventories, whole-file reads and per-file lines.

A folder tree is a table (path, modification_time, length, content), which
is exactly what Spark's ``binaryFile`` source returns for a real folder, so
the same functions work on a stored tree table and on a live directory read
with :func:`read_tree`.

A file is *listed* when it is not empty and no component of its path starts
with ``_`` or ``.`` (job markers such as ``_SUCCESS`` and hidden checksum
files), matching what Spark's own file sources skip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import split_lines, word_tokens
from recordflow.sources.lines import read_table

FILES_TABLE = "text_files"
DEFAULT_ROOT = "files/host00"
_HIDDEN_COMPONENT = "(^|/)[_.]"


def read_tree(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """Read every file under ``path`` as ``path, modification_time, length[, content]``.

    Without ``content`` the file bytes are never read, so a listing of a huge
    tree only touches metadata.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
          .withColumnRenamed("modificationTime", "modification_time"))
    cols = ["path", "modification_time", "length"] + (["content"] if with_content else [])
    return df.select(*cols)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, content``: the full text of each file under ``path`` as one row.

    Files that are empty or whose name starts with ``_`` or ``.`` are skipped
    by Spark's file listing.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("content")
    )


def _listed(path: Column) -> Column:
    return ~path.rlike(_HIDDEN_COMPONENT)


def listed_files(tree: DataFrame) -> DataFrame:
    """Files that are not empty and have no hidden or underscore path component."""
    return tree.where((F.col("length") > 0) & _listed(F.col("path")))


def _name(path: Column) -> Column:
    return F.regexp_extract(path, "([^/]*)\\z", 1)


def inventory(tree: DataFrame, root: str = DEFAULT_ROOT, recursive: bool = False) -> DataFrame:
    """``path, name, length`` of the files directly in ``root`` (or anywhere below it)."""
    root = root.rstrip("/")
    prefix = root + "/"
    p = F.col("path")
    rest = F.substring(p, len(prefix) + 1, 1 << 30)
    inside = p.startswith(prefix) & (F.length(p) > len(prefix))
    if recursive:
        ok = inside & ~rest.rlike(_HIDDEN_COMPONENT)
    else:
        ok = inside & ~rest.contains("/") & ~rest.rlike("^[_.]")
    return tree.where(ok & (F.col("length") > 0)).select("path", _name(p).alias("name"), "length")


def whole_texts(tree: DataFrame) -> DataFrame:
    """``path, text, lines``: each listed file decoded as UTF-8 (bad bytes as U+FFFD)."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    files = listed_files(tree).select("path", text.alias("text"))
    return files.select("path", "text", F.size(split_lines("text")).cast("bigint").alias("lines"))


def lines_of(tree: DataFrame) -> DataFrame:
    """``path, line_no, line``: every line of every listed file, terminators removed."""
    texts = whole_texts(tree)
    return texts.select(
        "path", F.posexplode(split_lines("text")).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("bigint"))


def folder_totals(tree: DataFrame) -> DataFrame:
    """``folder, files, bytes`` of listed files held directly in each folder."""
    files = listed_files(tree).select(
        F.regexp_extract("path", "^(.*)/[^/]*\\z", 1).alias("folder"), "length"
    )
    return files.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def tree_word_counts(tree: DataFrame) -> DataFrame:
    """``word, n`` over every line of every listed file."""
    lines = lines_of(tree)
    toks = lines.select(F.explode(word_tokens("line")).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


# ---- queries over a folder of tables ------------------------------------------------


def _tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILES_TABLE)


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files directly in the default root folder."""
    return inventory(_tree(spark, tables_dir), DEFAULT_ROOT)


def file_inventory_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files anywhere under the default root folder."""
    return inventory(_tree(spark, tables_dir), DEFAULT_ROOT, recursive=True)


def whole_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed file as one text with its line count."""
    return whole_texts(_tree(spark, tables_dir))


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of every listed file."""
    return lines_of(_tree(spark, tables_dir))


def folder_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files and bytes per folder."""
    return folder_totals(_tree(spark, tables_dir))


def whole_file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over whole files of the tree."""
    return tree_word_counts(_tree(spark, tables_dir))


# ---- the same queries as DuckDB SQL over the text_files table, used by the tests ----

_LISTED_SQL = "length > 0 AND NOT regexp_matches(path, '(^|/)[_.]')"

FILE_INVENTORY_SQL = f"""
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, length FROM text_files
WHERE starts_with(path, '{DEFAULT_ROOT}/') AND length > 0
  AND NOT contains(substr(path, {len(DEFAULT_ROOT) + 2}), '/')
  AND NOT regexp_matches(substr(path, {len(DEFAULT_ROOT) + 2}), '^[_.]')
  AND length(path) > {len(DEFAULT_ROOT) + 1}"""

FILE_INVENTORY_RECURSIVE_SQL = f"""
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, length FROM text_files
WHERE starts_with(path, '{DEFAULT_ROOT}/') AND length > 0
  AND NOT regexp_matches(substr(path, {len(DEFAULT_ROOT) + 2}), '(^|/)[_.]')
  AND length(path) > {len(DEFAULT_ROOT) + 1}"""

FOLDER_SIZES_SQL = f"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS files,
       sum(length)::BIGINT AS bytes
FROM text_files WHERE {_LISTED_SQL} GROUP BY folder"""
