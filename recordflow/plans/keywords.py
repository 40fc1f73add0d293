"""The words that tell each file of a prose corpus from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.lineage import save
from recordflow.plans.words import PROSE_TABLE, _nfkc_lower
from recordflow.sources.lines import read_table

#: Scores that differ by a smaller share than this are tied.
TIE = 1e-9


def plain_word_counts(lines: DataFrame) -> DataFrame:
    """``file, word, n`` for runs of letters, marks and numbers, in NFKC form and lower case.

    Texts between blanks are counted as they are first, and only the different
    ones of a file are folded; no form or case depends on what is beyond a blank.
    """
    texts = lines.select("file", F.explode(F.split("value", "[ \\t]+")).alias("_text")).where("_text != ''")
    counted = texts.groupBy("file", "_text").agg(F.count(F.lit(1)).alias("_n"))
    folded = counted.select("file", _nfkc_lower("_text").alias("_text"), "_n")
    found = folded.select("file", F.explode(F.regexp_extract_all("_text", F.lit("[\\p{L}\\p{M}\\p{N}]+"), F.lit(0))).alias("word"), "_n")
    return found.groupBy("file", "word").agg(F.sum("_n").alias("n"))


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``file, word, n, files, score``: the ``k`` words of each file with the highest scores, ties at the cut included.

    ``score`` is ``n``, the word's occurrences in the file, times the natural
    logarithm of the number of all files over ``files``, those that hold the
    word.  A word of every file has no score and is left out.  Each task keeps
    ``k`` words of a file to find the cut, so a very large file isn't sorted as a whole.
    """
    counts = save(plain_word_counts(lines))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.select(F.count_distinct("file")).scalar()
    scored = save(counts.join(save(holding), "word").withColumn("score", F.col("n") * F.log(all_files / F.col("files"))).where("score > 0"))
    best = scored.select("file", "score", F.row_number().over(Window.partitionBy("file").orderBy(F.desc("score"))).alias("_place"))
    cut = best.where(F.col("_place") <= k).groupBy("file").agg(F.min("score").alias("_least"))
    return scored.join(cut, "file").where(F.col("score") * (1 + TIE) >= F.col("_least")).select("file", "word", "n", "files", "score")


def story_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best tell each prose file from the others."""
    return keywords(read_table(spark, tables_dir, PROSE_TABLE))
