"""Folders of plain text files as a line table with true byte offsets.

Files are read in splits, so a large one is spread over many tasks.  The reader
ends lines at LF alone, which keeps every other byte; lines within these, which
end in CR, are cut here.  Each task counts bytes from the start of its splits, and
a small table of the splits' sizes gives where they begin in their files.

A file is UTF-8 if all of it is valid UTF-8, else it is in the legacy encoding.
As one bad byte decides that, all lines are first saved as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.text import decode_bytes
from recordflow.operators.lineage import save
from recordflow.session import enable_legacy_charsets

_CR = 13
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_LINES_DDL = "_file bigint, _split bigint, at bigint, size bigint, value binary"


def cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts rows ``_file, _split, value``, which ended in LF, at every CR and the LF.

    Adds ``at``, the place in the split, and ``size``, the bytes up to the next
    line.  The rows of a split come one after another, over any number of batches.
    """
    last, read = None, 0  # the split of the row before, and how much of it has been read
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(2).cast(pa.large_binary())
        bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
        data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        new = np.append(tuple(keys[:, 0]) != last, (np.diff(keys) != 0).any(axis=0))

        breaks = np.flatnonzero(data == _CR)
        row = np.searchsorted(bounds, breaks, "right") - 1
        inner = breaks + 1 < bounds[row + 1]  # at the end of a row, CR and LF are one end
        begins = np.sort(np.concatenate([bounds[:-1], breaks[inner] + 1]), kind="stable")
        owner = np.sort(np.concatenate([np.arange(len(values)), row[inner]]))
        # Every row before took one more byte, its LF.
        begun = bounds[:-1] + np.arange(len(values))
        base = np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
        start = np.where(new[base], begun[base], -read)
        at = begins + owner - start[owner]
        ends = np.append(begins[1:] + owner[1:], bounds[-1] + len(values))

        kept = np.concatenate([[0], np.cumsum(data != _CR)])
        lines = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [
            None, pa.py_buffer(kept[np.append(begins, len(data))].astype(np.int64)), pa.py_buffer(data[data != _CR].tobytes())])
        yield pa.RecordBatch.from_pydict({
            "_file": keys[0][owner], "_split": keys[1][owner], "at": at, "size": ends - begins - owner, "value": lines.cast(pa.binary())})
        last, read = tuple(keys[:, -1]), int(ends[-1] - start[-1])


def load_text_folder(spark: SparkSession, folder: str, legacy: str = "GBK") -> DataFrame:
    """``file, byte_offset, value, encoding``: every line of the plain text files anywhere under ``folder``.

    ``file`` is the path below the folder.  LF, CR and CRLF end a line and are
    not part of it; what follows the last one is a line too, if there is
    anything.  ``byte_offset`` counts the bytes of the file before the line.
    ``encoding`` is ``UTF-8`` or, for a file with any other bytes, ``legacy``;
    bytes without a meaning there become U+FFFD.  Nothing else is changed, so the
    lines and their ends add up to the file again.  A byte order mark
    is the first character of its line.  Files and folders whose names begin with
    ``_`` or ``.`` are left out; empty files have no lines.
    """
    enable_legacy_charsets(spark)
    reader = spark.read.option("recursiveFileLookup", "true")
    path, size = F.col("_metadata.file_path"), F.col("_metadata.file_size")
    raw = reader.option("lineSep", "\n").text(folder).select(
        F.xxhash64(path).alias("_file"), F.col("_metadata.file_block_start").alias("_split"), F.col("value").cast("binary"))
    lines = save(raw.mapInArrow(cut_lines, _LINES_DDL))

    splits = lines.groupBy("_file", "_split").agg(F.sum("size").alias("_bytes"), F.bool_and(F.is_valid_utf8(F.col("value").cast("string"))).alias("_valid"))
    whole = Window.partitionBy("_file")
    before = F.sum("_bytes").over(whole.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    # Listing files doesn't read them.
    files = save(reader.format("binaryFile").load(folder).select(F.xxhash64(path).alias("_file"), _below(spark, folder, path).alias("file"), size.alias("_size")).where(~F.col("file").rlike("(^|/)[_.]")))
    # The reader drops a byte order mark, and counts an LF after the last line even if there is none.
    marked = (F.col("_size") - F.sum("_bytes").over(whole)).between(len(_BYTE_ORDER_MARK) - 1, len(_BYTE_ORDER_MARK))
    splits = save(splits.join(files, "_file").select(
        "_file", "_split", "file", F.coalesce(before, F.lit(0)).alias("_before"), marked.alias("_marked"),
        F.when(F.bool_and("_valid").over(whole), "UTF-8").otherwise(legacy).alias("encoding")))
    only_mark = files.where(F.col("_size") == len(_BYTE_ORDER_MARK)).join(splits, "_file", "left_anti").select(
        "file", F.lit(0).cast("bigint").alias("byte_offset"), F.lit(_BYTE_ORDER_MARK).cast("string").alias("value"), F.lit("UTF-8").alias("encoding"))

    place = F.col("_before") + F.col("at")
    value = F.when(F.col("_marked") & (place == 0), F.concat(F.lit(_BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    found = lines.join(splits, ["_file", "_split"]).select(
        "file", (place + F.when(F.col("_marked") & (place > 0), len(_BYTE_ORDER_MARK)).otherwise(0)).alias("byte_offset"),
        F.when(F.col("encoding") == "UTF-8", value.cast("string")).otherwise(decode_bytes(value, legacy)).alias("value"), "encoding")
    return found.unionByName(only_mark)


def _below(spark: SparkSession, folder: str, path: Column) -> Column:
    """What follows the folder in the URIs of files under it."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    inside = F.regexp_replace(path, "^[A-Za-z0-9+.-]+:(//[^/]*)?", "")
    name = F.substring(inside, F.lit(len(root.toUri().getRawPath().rstrip("/")) + 2), F.length(path))
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
