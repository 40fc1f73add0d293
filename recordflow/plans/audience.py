"""Which web hosts have phones in common, from the traffic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.lineage import save
from recordflow.operators.ordering import ranked
from recordflow.plans.traffic import _VALID_TRAFFIC_SQL, TRAFFIC_TABLE, parse_records
from recordflow.sources.lines import read_table


def host_visitors(lines: DataFrame) -> DataFrame:
    """``host, phone``, once each, of valid lines that name a host.

    The host ends at its first ``/``.  One without a dot is another field that
    moved up, and is left out.
    """
    valid = parse_records(lines.select("value")).where("reason is null")
    named = valid.select(F.substring_index("host", "/", 1).alias("host"), "phone")
    return named.where(F.contains("host", F.lit("."))).distinct()


def shared_audience(lines: DataFrame) -> DataFrame:
    """``host_a, host_b, phones, overlap`` for every two hosts that share a phone.

    ``phones`` use both hosts, and ``overlap`` is their share of all that use
    either.  ``host_a`` comes first in byte order.  Hosts, which may be very long,
    are numbered in that order first, and pairs are counted by number.  Each task
    counts its own pairs before they are shuffled, and a pair is only made
    where a phone uses both, so none is made that the result lacks.
    """
    visits = save(host_visitors(lines))
    hosts = save(ranked(visits.groupBy("host").agg(F.count(F.lit(1)).alias("visitors")), "host", out="no"))
    used = save(visits.join(hosts, "host").select("phone", "no"))
    both = used.withColumnRenamed("no", "a").join(used.withColumnRenamed("no", "b"), "phone").where("a < b")
    pairs = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("phones"))
    for side in ("a", "b"):
        pairs = pairs.join(hosts.select(F.col("no").alias(side), F.col("host").alias(f"host_{side}"), F.col("visitors").alias(f"_{side}")), side)
    return pairs.select("host_a", "host_b", "phones", (F.col("phones") / (F.col("_a") + F.col("_b") - F.col("phones"))).alias("overlap"))


def traffic_shared_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts that share phones, and how much of their audience."""
    return shared_audience(read_table(spark, tables_dir, TRAFFIC_TABLE))


# ---- the same query as DuckDB SQL over the traffic_log table, used by the tests ----

TRAFFIC_SHARED_AUDIENCE_SQL = _VALID_TRAFFIC_SQL + """
, visits AS (
  SELECT DISTINCT split_part(regexp_split_to_array(rtrim(value, chr(9)), '\\t+')[5], '/', 1) AS host, phone
  FROM valid WHERE contains(host, '.')
), hosts AS (SELECT host, count(*) AS visitors FROM visits GROUP BY host),
pairs AS (
  SELECT a.host AS host_a, b.host AS host_b, count(*) AS phones
  FROM visits a JOIN visits b ON a.phone = b.phone AND a.host < b.host GROUP BY ALL
)
SELECT host_a, host_b, phones, phones / (a.visitors + b.visitors - phones) AS overlap
FROM pairs JOIN hosts a ON host_a = a.host JOIN hosts b ON host_b = b.host"""
