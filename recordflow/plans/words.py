"""Word counts over a prose corpus stored as a line table (file, byte_offset, value).

Tokens follow the classic MapReduce word count: ``,`` ``.`` ``:`` become
spaces, the line is split on single spaces and trailing empty tokens are
dropped.  The empty word (from doubled spaces or blank lines) is a word.
Counting is a partial-then-final hash aggregate, so even the hottest word
is combined inside each task before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from recordflow.functions.text import word_tokens
from recordflow.sinks.text import key_value_line, write_sorted_lines
from recordflow.sources.lines import number_lines, read_job_lines, read_table

PROSE_TABLE = "prose_lines"


def tokens(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per token: the line's other columns plus ``word``."""
    out = lines.select(*lines.columns, F.explode(word_tokens("value")).alias("word"))
    return out if keep_empty else out.where(F.col("word") != "")


def word_counts(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``word, n``: the count of every distinct token."""
    toks = lines.select(F.explode(word_tokens("value")).alias("word"))
    if not keep_empty:
        toks = toks.where(F.col("word") != "")
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_by_file(lines: DataFrame) -> DataFrame:
    """``file, word, n``: token counts per source file."""
    toks = lines.select("file", F.explode(word_tokens("value")).alias("word"))
    return toks.groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(lines: DataFrame) -> DataFrame:
    """``word, files, n``: files holding each token and its total count.

    Counts per (file, word) first, which collapses repeats inside each file
    before the second, per-word aggregate.
    """
    per_file = word_counts_by_file(lines)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("n")
    )


@pandas_udf(StringType())
def _nfkc_lower(words: pd.Series) -> pd.Series:
    return words.map(lambda w: unicodedata.normalize("NFKC", w).lower())


def folded_word_counts(lines: DataFrame) -> DataFrame:
    """``word, n`` where case and Unicode compatibility forms do not matter.

    Exact tokens are counted first; only the distinct tokens then pass through
    the NFKC + lower-case fold (a vectorised pandas UDF, as Spark has no NFKC
    function), and the folded counts are summed.  Empty tokens are dropped.
    """
    exact = word_counts(lines, keep_empty=False)
    folded = exact.select(_nfkc_lower("word").alias("word"), "n")
    return folded.where(F.col("word") != "").groupBy("word").agg(F.sum("n").alias("n"))


def token_positions(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, position, token``: every token with its place in the line."""
    return lines.select(
        "file", "byte_offset", F.posexplode(word_tokens("value")).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


#: Words that the sketch of frequent words holds at most.
TRACKED_WORDS = 100_000


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """``word, n_est``: the ``k`` most frequent words, estimated in bounded memory.

    Each task keeps a sketch of the words that may be frequent; its size bounds
    the error at a small part of all tokens, whatever the vocabulary.
    """
    tokens_ = lines.select(F.explode(word_tokens("value")).alias("word"))
    top = tokens_.agg(F.expr(f"approx_top_k(word, {int(k)}, {TRACKED_WORDS})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").cast("double").alias("n_est"))


def distinct_words_per_file(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``file, words_est``: HyperLogLog++ estimate of each file's vocabulary.

    Each task keeps one fixed-size sketch per file, so memory does not grow
    with the vocabulary; ``rsd`` is the target relative standard deviation.
    """
    toks = lines.select("file", F.explode(word_tokens("value")).alias("word"))
    return toks.groupBy("file").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("words_est")
    )


# ---- queries over a folder of tables ------------------------------------------------


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every token of the prose corpus."""
    return word_counts(read_table(spark, tables_dir, PROSE_TABLE))


def word_count_no_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count without the empty word."""
    return word_counts(read_table(spark, tables_dir, PROSE_TABLE), keep_empty=False)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per source file."""
    return word_counts_by_file(read_table(spark, tables_dir, PROSE_TABLE))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, the files it appears in and its total count."""
    return document_frequency(read_table(spark, tables_dir, PROSE_TABLE))


def word_count_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count folding case and Unicode compatibility forms."""
    return folded_word_counts(read_table(spark, tables_dir, PROSE_TABLE))


def token_positions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its file, line offset and position."""
    return token_positions(read_table(spark, tables_dir, PROSE_TABLE))


def word_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    return top_words(read_table(spark, tables_dir, PROSE_TABLE), 20)


def distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size per prose file."""
    return distinct_words_per_file(read_table(spark, tables_dir, PROSE_TABLE))


def line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prose file's lines numbered from zero in file order."""
    lines = read_table(spark, tables_dir, PROSE_TABLE).select("file", "byte_offset", "value")
    return number_lines(lines).select("file", "line_no", "value")


# ---- batch job ----------------------------------------------------------------------


def run_word_count(spark: SparkSession, input_path: str, output_path: str,
                   keep_empty: bool = True, text: bool = False) -> DataFrame:
    """Job: count the words of a prose line table (of text files with ``text``); write ``word<TAB>n`` sorted by word."""
    counts = word_counts(read_job_lines(spark, input_path, text), keep_empty)
    write_sorted_lines(counts, key_value_line("word", "n"), output_path, "word")
    return counts


# ---- the same queries as DuckDB SQL over the prose_lines table, used by the tests ----

_TOKENS_SQL = """
WITH spaced AS (
  SELECT file, byte_offset,
         replace(replace(replace(value, ',', ' '), '.', ' '), ':', ' ') AS s
  FROM prose_lines
), toks AS (
  SELECT file, byte_offset,
         unnest(CASE WHEN s = '' THEN ['']
                     WHEN rtrim(s, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(s, ' '), ' ') END) AS word
  FROM spaced
)"""

WORD_COUNT_SQL = _TOKENS_SQL + "\nSELECT word, count(*) AS n FROM toks GROUP BY word"

WORD_COUNT_NO_EMPTY_SQL = (
    _TOKENS_SQL + "\nSELECT word, count(*) AS n FROM toks WHERE word <> '' GROUP BY word"
)

WORD_COUNT_BY_FILE_SQL = _TOKENS_SQL + "\nSELECT file, word, count(*) AS n FROM toks GROUP BY file, word"

WORD_DOCUMENT_FREQUENCY_SQL = (
    _TOKENS_SQL
    + "\nSELECT word, count(DISTINCT file) AS files, count(*) AS n FROM toks GROUP BY word"
)

TOKEN_POSITIONS_SQL = _TOKENS_SQL.replace(
    "unnest(CASE", "generate_subscripts(CASE WHEN s = '' THEN [''] WHEN rtrim(s, ' ') = '' "
    "THEN []::VARCHAR[] ELSE string_split(rtrim(s, ' '), ' ') END, 1) - 1 AS position,\n"
    "         unnest(CASE"
) + "\nSELECT file, byte_offset, CAST(position AS INTEGER) AS position, word AS token FROM toks"

LINE_NUMBERS_SQL = """
SELECT file, row_number() OVER (PARTITION BY file ORDER BY byte_offset) - 1 AS line_no, value
FROM (SELECT DISTINCT file, byte_offset, value FROM prose_lines)"""
