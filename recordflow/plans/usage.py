"""How phones use traffic over time: sessions, quotas and sudden jumps.

All jobs here follow each phone's records in the order of their times, across
files and collection days.  Times are cut into chunks that are worked on by
themselves, and only what a chunk leaves to the next one goes on in order: one
row for each session, or one sum for each chunk.  So a phone with a large share of all
records is spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.lineage import save
from recordflow.plans.traffic import _VALID_TRAFFIC_SQL, TRAFFIC_TABLE, valid_lines
from recordflow.sources.lines import read_table

#: Milliseconds of a chunk of time.
CHUNK_MS = 6 * 3_600_000
_MS_PER_DAY = 86_400_000
#: First and last millisecond of the years 1 to 9999.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def has_date() -> F.Column:
    """Whether ``record_ms`` is a time in the years 1 to 9999; false for null."""
    return F.coalesce(F.col("record_ms").between(_FIRST_MS, _LAST_MS), F.lit(False))


def timed_records(lines: DataFrame) -> DataFrame:
    """``phone, record_ms, total`` of valid lines whose time is in the years 1 to 9999."""
    return valid_lines(lines, "phone", "record_ms", "total").where(has_date()).select("phone", "record_ms", "total")


def _chunk(chunk_ms: int) -> F.Column:
    return F.floor(F.col("record_ms") / chunk_ms)


def utc_day() -> F.Column:
    """The UTC date of ``record_ms``."""
    return F.date_from_unix_date(F.floor(F.col("record_ms") / _MS_PER_DAY).cast("int"))


def sessions(lines: DataFrame, pause_ms: int = 30 * 60_000, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """``phone, session_start, session_end, lines, total``: stretches of traffic without a longer pause.

    A record more than ``pause_ms`` after the phone's last one begins a session.
    Sessions are first found within chunks of time; those that a border cut in
    two are then joined.  For that, a phone has no more rows than pauses and
    chunks fit into its time, however many records it has.
    """
    parts = ["phone", "_chunk", "_part"]
    at_time = timed_records(lines).groupBy("phone", "record_ms").agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total"))
    within = Window.partitionBy("phone", "_chunk").orderBy("record_ms")
    begins = F.coalesce(F.col("record_ms") - F.lag("record_ms").over(within) > pause_ms, F.lit(True)).cast("int")
    marked = at_time.withColumn("_chunk", _chunk(chunk_ms)).withColumn("_begins", begins)
    pieces = marked.withColumn("_part", F.sum("_begins").over(within)).groupBy(*parts).agg(
        F.min("record_ms").alias("_first"), F.max("record_ms").alias("_last"), F.sum("lines").alias("lines"), F.sum("total").alias("total"))

    in_order = Window.partitionBy("phone").orderBy("_first")
    apart = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) > pause_ms, F.lit(True)).cast("int")
    joined = pieces.withColumn("_apart", apart).withColumn("_session", F.sum("_apart").over(in_order)).groupBy("phone", "_session")
    return joined.agg(
        F.timestamp_millis(F.min("_first")).alias("session_start"), F.timestamp_millis(F.max("_last")).alias("session_end"),
        F.sum("lines").alias("lines"), F.sum("total").alias("total")).drop("_session")


def quota_reached(lines: DataFrame, quota: int = 1_000_000, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """``phone, month, reached_at, used``: when each phone's traffic of a calendar month (UTC) first comes to ``quota`` bytes.

    ``used`` is the sum over all records of the month up to and including that
    time.  Amounts may be negative, so a sum can reach the quota and fall below it again.
    """
    month = ["phone", "month"]
    at_time = timed_records(lines).groupBy("phone", "record_ms").agg(F.sum("total").alias("total"))
    # A chunk belongs to one month, as borders of months cut it.
    at_time = save(at_time.select("*", F.trunc(utc_day(), "month").alias("month"), _chunk(chunk_ms).alias("_chunk")))
    chunks = at_time.groupBy(*month, "_chunk").agg(F.sum("total").alias("_sum"))
    earlier = Window.partitionBy(*month).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = save(chunks.select(*month, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    upto = Window.partitionBy(*month, "_chunk").orderBy("record_ms")
    used = at_time.join(before, [*month, "_chunk"]).withColumn("used", F.col("_before") + F.sum("total").over(upto))
    first = used.where(F.col("used") >= quota).groupBy(*month).agg(F.min(F.struct("record_ms", "used")).alias("first"))
    return first.select(*month, F.timestamp_millis("first.record_ms").alias("reached_at"), "first.used")


def usage_spikes(lines: DataFrame, factor: int = 10, days: int = 7) -> DataFrame:
    """``phone, day, total, before``: days with at least ``factor`` times the phone's daily mean of the ``days`` before.

    Days are those of the records' own times (UTC); days without lines add
    nothing to ``before``, the sum over the days before, which must be above 0.
    """
    daily = timed_records(lines).groupBy("phone", utc_day().alias("day")).agg(F.sum("total").alias("total"))
    week = Window.partitionBy("phone").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    found = daily.withColumn("before", F.sum("total").over(week))
    return found.where((F.col("before") > 0) & (F.col("total") * days >= F.col("before") * factor))


# ---- queries over a folder of tables ------------------------------------------------


def traffic_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage sessions of each phone, apart by more than half an hour."""
    return sessions(read_table(spark, tables_dir, TRAFFIC_TABLE))


def traffic_quota_reached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each phone has used a million bytes in a month."""
    return quota_reached(read_table(spark, tables_dir, TRAFFIC_TABLE))


def traffic_usage_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a phone uses ten times what it did in the week before."""
    return usage_spikes(read_table(spark, tables_dir, TRAFFIC_TABLE))


# ---- the same queries as DuckDB SQL over the traffic_log table, used by the tests ----

TIMED_RECORDS_SQL = _VALID_TRAFFIC_SQL + f"""
, records AS (
  SELECT phone, record_ms, total, day FROM timed WHERE record_ms BETWEEN {_FIRST_MS} AND {_LAST_MS}
)"""

TRAFFIC_SESSIONS_SQL = TIMED_RECORDS_SQL + """
, marked AS (
  SELECT *, coalesce(record_ms - lag(record_ms) OVER w > 1800000, true)::INTEGER AS begins
  FROM records WINDOW w AS (PARTITION BY phone ORDER BY record_ms)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY phone ORDER BY record_ms) AS session FROM marked
)
SELECT phone, epoch_ms(min(record_ms)) AS session_start, epoch_ms(max(record_ms)) AS session_end,
       count(*) AS lines, sum(total)::BIGINT AS total
FROM numbered GROUP BY phone, session"""

TRAFFIC_QUOTA_REACHED_SQL = TIMED_RECORDS_SQL + """
, running AS (
  SELECT phone, CAST(date_trunc('month', day) AS DATE) AS month, record_ms,
         sum(total) OVER (PARTITION BY phone, date_trunc('month', day) ORDER BY record_ms)::BIGINT AS used
  FROM records
)
SELECT phone, month, epoch_ms(min(record_ms)) AS reached_at, arg_min(used, record_ms) AS used
FROM running WHERE used >= 1000000 GROUP BY phone, month"""

TRAFFIC_USAGE_SPIKES_SQL = TIMED_RECORDS_SQL + """
, daily AS (SELECT phone, day, sum(total)::BIGINT AS total FROM records GROUP BY phone, day),
joined AS (
  SELECT a.phone, a.day, a.total, sum(b.total)::BIGINT AS before
  FROM daily a JOIN daily b ON a.phone = b.phone AND b.day >= a.day - 7 AND b.day < a.day
  GROUP BY a.phone, a.day, a.total
)
SELECT * FROM joined WHERE before > 0 AND total * 7 >= before * 10"""
