"""Order-dependent operators: carry-forward, ranking snapshots and top-k with ties.

State that flows along an order is computed inside bounded chunks and
stitched together through small per-chunk tables, so no task has to see a
whole file.  Positions in a ranking are numbered range by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.lineage import materialize, save
from recordflow.sources.lines import CHUNK_BYTES


def carry_forward(df: DataFrame, value: str, out: str, by: str = "file",
                  order: str = "byte_offset", initial: int = 0,
                  chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Add ``out``: ``value`` where it is not null, else the last non-null value before it.

    Rows are grouped by ``by`` and ordered by ``order`` (a byte offset); a row
    with no earlier non-null value gets ``initial``.  Rows are shuffled once by
    (``by``, chunk of ``order``); the fill runs inside each chunk and a small
    table of each chunk's last value carries it across chunk borders.  The
    (narrow) input is materialised first, so both passes read it once.
    """
    rows = materialize(df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_bytes))))
    chunked = rows.repartition(by, "_chunk")
    has_value = F.col(value).isNotNull()
    # one row per (file, chunk) and task before the shuffle: a combining aggregate
    chunk_last = rows.groupBy(by, "_chunk").agg(
        F.max_by(F.col(value), F.when(has_value, F.col(order))).alias("_last")
    )
    earlier = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = chunk_last.select(
        by, "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carry_in")
    )
    upto = Window.partitionBy(by, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = chunked.join(carry_in, [by, "_chunk"]).withColumn(
        out,
        F.coalesce(
            F.last(value, ignorenulls=True).over(upto), F.col("_carry_in"), F.lit(initial)
        ),
    )
    return filled.drop("_chunk", "_carry_in")


def ranked(df: DataFrame, *order: Column | str, out: str = "position") -> DataFrame:
    """Add the 0-based place of each row in the given order.

    Rows are dealt to tasks by ranges of that order, sorted there and saved with
    their place in the range; the sizes of the ranges before give where its numbers start.
    """
    ids = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    # An id has the number of its range above 33 bits for the place in it.
    ranges = save(ids.select(*df.columns, F.shiftright("_id", 33).alias("_range"), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_place")))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # one row per partition, whatever the input
    return ranges.join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_start") + F.col("_place")).cast("int").alias(out))


def top_with_ties(df: DataFrame, score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``score`` is among the ``k`` highest, ties at the cut included.

    ``rank`` is 1 plus the number of rows with a strictly greater score.  The
    cut value comes from a distributed top-k (each task keeps ``k`` rows) and
    is applied as a scalar filter, so only the winners reach the ranking.  The
    input is materialised once, so the cut does not recompute it.
    """
    df = materialize(df)
    cut = df.select(score).orderBy(F.col(score).desc()).limit(k).agg(F.min(score))
    winners = df.where(F.col(score) >= cut.scalar())
    ranking = winners.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(score).desc())))
    return ranking.withColumn(rank_col, F.col(rank_col).cast("int"))


def last_label_per_score(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row per score holding the greatest label (byte order) that has it."""
    return df.groupBy(score).agg(F.max(label).alias(label))


def ranking_snapshots(ranking: DataFrame, label: str, score: str, sentinel: str) -> DataFrame:
    """Snapshots of a score -> label ranking built by visiting labels in ascending order.

    Visiting a label files it under its score and evicts any label already
    there.  After each visit that leaves ``sentinel`` in the ranking, the
    whole ranking is emitted: ``as_of`` = the visited label, ``visit`` = its
    1-based visit number and ``position`` = 0-based place by score.

    A label stays in the ranking from its own visit until the next visit of a
    label with the same score.  Snapshots exist from the sentinel's visit up
    to the visit that evicts it.  Each entry expands to the visit numbers it
    is present in and is matched to its snapshots on that number, so the
    output is produced by an equi-join, without range or cross joins.
    ``ranking`` has one row per label.
    """
    numbered = ranked(ranking.select(label, score), label, out="_visit").withColumn("_visit", F.col("_visit") + 1)
    same_score = Window.partitionBy(score).orderBy("_visit")
    spans = numbered.withColumn("_until", F.lead("_visit").over(same_score))
    sentinel_row = spans.where(F.col(label) == F.lit(sentinel))
    s_from = sentinel_row.select(F.min("_visit")).scalar()
    s_until = sentinel_row.select(F.min("_until")).scalar()
    visits_total = numbered.select(F.max("_visit")).scalar()
    snap_last = F.coalesce(s_until - 1, visits_total)
    first = F.greatest(F.col("_visit"), s_from)
    last = F.least(F.coalesce(F.col("_until") - 1, visits_total), snap_last)
    # greatest() skips nulls, so an absent sentinel must be ruled out explicitly
    entries = spans.where(s_from.isNotNull() & (last >= first)).select(
        label, score, F.explode(F.sequence(first, last)).alias("visit")
    )
    visit_names = numbered.select(F.col("_visit").alias("visit"), F.col(label).alias("as_of"))
    snap = entries.join(visit_names, "visit")
    pos = Window.partitionBy("visit").orderBy(score)
    return snap.select(
        "as_of",
        "visit",
        (F.row_number().over(pos) - 1).cast("int").alias("position"),
        label,
        score,
    )
