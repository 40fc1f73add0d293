"""Record-level operators: positional fields and multi-line records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import with_split_fields


def extract_delimited(df: DataFrame, text: Column | str, positions: dict[str, int],
                      delimiter: str = ",", strip_quotes: bool = False) -> DataFrame:
    """Add ``n_fields`` and one column per named 0-based field position.

    The text is split on every ``delimiter`` (trailing empty fields dropped);
    quotes protect nothing, and with ``strip_quotes`` every ``"`` is deleted
    first.  A position beyond the last field gives null.
    """
    source = F.col(text) if isinstance(text, str) else text
    if strip_quotes:
        source = F.translate(source, '"', "")
    extract = {"n_fields": F.size}
    for name, pos in positions.items():
        extract[name] = (lambda p: lambda f: F.get(f, p))(pos)
    return with_split_fields(df, source, delimiter, extract)


def group_lines(numbered: DataFrame, n: int = 2, sep: str = "", keep_partial: bool = False,
                text: str = "text", file: str = "file", line_no: str = "line_no") -> DataFrame:
    """``file, record_no, record``: every ``n`` consecutive lines of a file joined by ``sep``.

    Lines ``k*n .. k*n+n-1`` form record ``k``.  A file's last, incomplete
    group is dropped unless ``keep_partial``.  A group never holds more than
    ``n`` lines, so no task collects an unbounded list.
    """
    rec = numbered.withColumn("record_no", F.floor(F.col(line_no) / n).cast("bigint"))
    grouped = rec.groupBy(file, "record_no").agg(
        F.array_sort(F.collect_list(F.struct(F.col(line_no).alias("no"), F.col(text).alias("t"))))
        .alias("_lines")
    )
    if not keep_partial:
        grouped = grouped.where(F.size("_lines") == n)
    record = F.array_join(F.transform("_lines", lambda x: x["t"]), sep)
    return grouped.select(file, "record_no", record.alias("record"))
