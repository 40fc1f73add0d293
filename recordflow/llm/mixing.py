"""Mixing sources to target weights by systematic sampling.

Each row of a source has an expected number of copies.  These are summed up in
row order within the source, one random offset is added, and a row is emitted
once for each whole number that its share of the sum crosses.  So every row
gets its expected number of copies rounded up or down, and any stretch of rows
is sampled evenly.

Rows lie in order of size, which keeps the words taken close to the target.
Rows that hold over a hundredth of their source by themselves are sampled
first, and the others make up for what rounding did to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.lineage import save

#: Rows of a source that are put in order together.
CHUNK_ROWS = 100


def word_count(text: Column) -> Column:
    """Number of words between blanks, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, source_size``.

    Sources take the weights in turn, ordered by code point with null last,
    and share ``share`` times the size of all.  No target goes beyond ``most``
    times its source's size; what is left over goes to the others by weight,
    until none is above.  The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1
    )
    rows = sizes.select("source", "source_size", weight.alias("_weight")).withColumn(
        "_most", F.col("source_size") * F.lit(float(most))
    )
    # Sources reach their limit in this order as everyone's share per unit of weight rises.
    rising = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everyone = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rows = rows.withColumns({
        "_level": (
            F.sum("source_size").over(everyone) * F.lit(float(share)) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
        ) / F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing)),
    })
    # The first source whose limit is above that share, and all after it, get the same share per weight.
    open_level = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.struct(
        (F.col("_most") / F.col("_weight")).alias("at"), F.col("_level").alias("level")))).over(everyone)["level"]
    return rows.withColumn("_open", open_level).select(
        "source", "source_size",
        F.least("_most", F.coalesce(F.col("_open") * F.col("_weight"), F.col("_most"))).alias("target"),
    )


def _copies(rows: DataFrame, rate: Column, place: Column, seed: int) -> DataFrame:
    """Adds ``copies``: whole numbers crossed by the sum of ``rate`` at this place (from 1) in the source."""
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor(offset + place * rate) - F.floor(offset + (place - 1) * rate)
    return rows.withColumn("copies", crossed.cast("long"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the row (0 to ``most``, rounded
    up).  Targets are those of :func:`source_targets`.  Rows of size 0 and
    null sources are treated like others; sources of total size 0 get no
    copies.  Repeated rows are sampled one by one.  Reruns over the same rows
    give the same result.  Input columns named like a new one are replaced.

    A source is ordered in chunks of about `CHUNK_ROWS` rows, which are chained
    by their row counts, so one large source is spread over all tasks.
    """
    docs = save(docs.drop("source_size", "target", "copies"))
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most)
    of_source = save(totals.select("source", "_rows").join(
        targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of"))

    def with_source(rows: DataFrame, extra: DataFrame) -> DataFrame:
        extra = extra.withColumnRenamed("source", "_of")
        return rows.join(extra, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")

    rows = with_source(docs, of_source)
    rate = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    is_large = F.col("size") * 100 > F.col("source_size")

    # At most a hundred rows of a source are this large.
    in_source = Window.partitionBy("source").orderBy(F.desc("size"), "doc_id")
    large = _copies(
        rows.where(is_large).withColumn("_place", F.row_number().over(in_source)), rate, F.col("_place"), seed
    ).drop("_place")
    taken = save(large.groupBy("source").agg(
        F.sum("size").alias("_large_size"), F.sum(F.col("size") * F.col("copies")).alias("_large_taken")))

    small = with_source(rows.where(~is_large), taken)
    left = F.col("target") - F.coalesce("_large_taken", F.lit(0))
    left_rate = F.coalesce(
        F.try_divide(left, (F.col("source_size") - F.coalesce("_large_size", F.lit(0))).cast("double")), F.lit(0.0)
    )
    small = small.withColumns({
        "_rate": F.greatest(F.lit(0.0), F.least(F.lit(float(most)), left_rate)),
        # One key, null sources included, so that rows are shuffled once for their order and for the join.
        "_chunk": F.struct("source", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("_rows") / CHUNK_ROWS)).alias("number")),
    })
    chunks = small.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_chunk.source").orderBy("_chunk.number").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # Every other chunk runs from large to small, so sizes stay alike where two chunks meet.
    by_size = Window.partitionBy("_chunk").orderBy(
        F.when(F.col("_chunk.number") % 2 == 0, F.col("size")).otherwise(-F.col("size")), "doc_id"
    )
    small = small.withColumn("_place", F.row_number().over(by_size)).join(chunks, "_chunk")
    small = _copies(small, F.col("_rate"), F.col("_place") + F.col("_before"), seed + 1)
    kept = [c for c in large.columns if c != "_rows"]
    return large.select(kept).unionByName(small.select(kept))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document the mix takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
