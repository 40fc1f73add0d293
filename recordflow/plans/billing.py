"""Charges for traffic, priced by the tariff of each phone's number on each day.

A tariff applies to all phones that begin with its prefix, from its first day on
until a later one for the same prefix.  Records are summed per phone and day
before anything is priced, so a phone with a large share of all records has one
row for each day, and only different phones are matched with prefixes.  Prices are
looked up by prefix and day, so a prefix may have any number of tariffs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.lineage import save
from recordflow.plans.traffic import TRAFFIC_TABLE, malformed_lines, valid_lines
from recordflow.plans.usage import TIMED_RECORDS_SQL, has_date, timed_records, utc_day
from recordflow.sinks.text import formatted_line, write_rejects, write_sorted_lines
from recordflow.sources.lines import read_job_lines, read_table

TARIFF_TABLE = "tariffs"


def longest_prefixes(daily: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Adds ``prefix`` to ``phone, day, ...``: the longest one that begins the phone and has a tariff by then, else null.

    A phone is matched with each of its prefixes once, however many tariffs these have.
    """
    first = save(tariffs.groupBy("prefix").agg(F.min("valid_from").alias("_since")))
    sizes = first.select(F.collect_set(F.length("prefix"))).scalar()
    begins = daily.select("phone").distinct().select("phone", F.explode(sizes).alias("_size")).where(F.col("_size") <= F.length("phone"))
    known = begins.withColumn("prefix", F.substring("phone", F.lit(1), F.col("_size"))).join(first, "prefix").groupBy("phone").agg(
        F.collect_list(F.struct("_size", "_since")).alias("_known"))
    longest = F.array_max(F.filter("_known", lambda prefix: prefix["_since"] <= F.col("day")))["_size"]
    return daily.join(known, "phone", "left").withColumn("prefix", F.substring("phone", F.lit(1), longest)).drop("_known")


def prefix_prices(days: DataFrame, tariffs: DataFrame) -> DataFrame:
    """``prefix, day, price`` for each different ``prefix, day``: the price of the prefix's latest tariff by then.

    Tariffs and days are put in order together, so a prefix has no more rows than there are dates.
    """
    begun = tariffs.select("prefix", F.col("valid_from").alias("day"), F.struct("tariff_id", "price_per_mb").alias("_tariff"))
    dates = days.select("prefix", "day").distinct().unionByName(begun, allowMissingColumns=True)
    latest = F.last("_tariff", ignorenulls=True).over(Window.partitionBy("prefix").orderBy("day"))
    return dates.groupBy("prefix", "day").agg(F.max("_tariff").alias("_tariff")).select("prefix", "day", latest["price_per_mb"].alias("price"))


def charges(lines: DataFrame, tariffs: DataFrame) -> DataFrame:
    """``phone, month, total, unrated, charge``: what each phone owes for each calendar month (UTC).

    A day is priced by the longest prefix that has a tariff by then, and by that
    prefix's latest one; of several from the same day, the greatest ``tariff_id``
    counts.  ``unrated`` is the part of ``total`` without a tariff.  The charge is
    exact until it is rounded, once, to hundredths, halves away from zero.
    """
    daily = save(timed_records(lines).groupBy("phone", utc_day().alias("day")).agg(F.sum("total").alias("total")))
    placed = save(longest_prefixes(daily, tariffs))
    priced = placed.join(prefix_prices(placed.where("prefix is not null"), tariffs), ["prefix", "day"], "left")
    monthly = priced.groupBy("phone", F.trunc("day", "month").alias("month")).agg(
        F.sum("total").alias("total"), F.sum(F.when(F.col("price").isNull(), F.col("total")).otherwise(0)).alias("unrated"),
        F.sum(F.col("total").cast("decimal(19,0)") * F.col("price").cast("decimal(9,4)")).alias("_micros"))
    # Prices are for a million bytes, so a hundredth is ten thousand of these.
    hundredths = F.round(F.coalesce("_micros", F.lit(0)), -4).cast("decimal(28,0)")
    return monthly.withColumn("charge", (hundredths * F.expr("0.000001BD")).cast("decimal(20,2)")).drop("_micros")


def undated_lines(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, value, reason``: lines with sound amounts that belong to no month."""
    return valid_lines(lines, "value", "record_ms").where(~has_date()).select("file", "byte_offset", "value", F.lit("bad_time").alias("reason"))


def traffic_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each phone owes for each month."""
    return charges(read_table(spark, tables_dir, TRAFFIC_TABLE), read_table(spark, tables_dir, TARIFF_TABLE))


def run_traffic_charges(spark: SparkSession, input_path: str, tariffs_path: str, output_path: str,
                        rejects_path: str | None = None, text: bool = False) -> DataFrame:
    """Job: write ``phone<TAB>month<TAB>total<TAB>unrated<TAB>charge`` lines sorted by phone and month.

    ``tariffs_path`` is a Parquet table ``tariff_id, prefix, valid_from, price_per_mb``.
    Lines that can't be charged are kept by ``write_rejects``; ``text`` reads text
    files in place of a line table.
    """
    lines = read_job_lines(spark, input_path, text)
    owed = save(charges(lines, spark.read.parquet(tariffs_path)))
    write_sorted_lines(owed, formatted_line("phone", "month", "total", "unrated", "charge", sep="\t"), output_path, "phone", "month")
    write_rejects(malformed_lines(lines).unionByName(undated_lines(lines)), output_path, rejects_path)
    return owed


# ---- the same query as DuckDB SQL over the traffic_log and tariffs tables, used by the tests ----

TRAFFIC_CHARGES_SQL = TIMED_RECORDS_SQL + """
, daily AS (SELECT phone, day, sum(total) AS total FROM records GROUP BY phone, day),
priced AS (
  SELECT phone, day, total, (
    SELECT price_per_mb FROM tariffs WHERE starts_with(phone, prefix) AND valid_from <= day
    ORDER BY length(prefix) DESC, valid_from DESC, tariff_id DESC LIMIT 1) AS price
  FROM daily
), monthly AS (
  SELECT phone, CAST(date_trunc('month', day) AS DATE) AS month, sum(total)::BIGINT AS total,
         coalesce(sum(total) FILTER (price IS NULL), 0)::BIGINT AS unrated,
         coalesce(sum(total::HUGEINT * (price * 10000)::BIGINT), 0)::HUGEINT AS parts
  FROM priced GROUP BY ALL
)
SELECT phone, month, total, unrated,
       (sign(parts) * ((abs(parts) + 50000000) // 100000000))::DECIMAL(20, 0) * 0.01::DECIMAL(3, 2) AS charge
FROM monthly"""
