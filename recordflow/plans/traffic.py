"""Subscriber traffic jobs over the traffic log line table.

The log is a line table (file, byte_offset, value, received_at).  A record is
a ragged, tab-separated line: record time, phone, device, ..., packets,
bytes up, bytes down, status.  Fields are split on runs of tabs with
trailing empty fields dropped; the phone is field 1 and the two amounts are
the third- and second-to-last fields.  A line is valid when it has at least
three fields and both amounts are 32-bit integers.

Rows stored twice share (file, byte_offset) and count once.  Deduplication
runs on a narrow projection of valid lines only, and every per-phone sum is
combined inside each task before its shuffle, so a phone holding a large
share of all rows costs one row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import (
    ASCII_DIGITS_FOR_UNICODE,
    UNICODE_DIGITS,
    parse_ascii_long,
    parse_int32,
    with_split_fields,
)
from recordflow.operators.aggregates import count_by_key, int_div, sum_by_key
from recordflow.operators.graph import connected_components
from recordflow.operators.lineage import materialize, save
from recordflow.operators.ordering import top_with_ties
from recordflow.operators.routing import DEFAULT_BUCKET, route_by_prefix
from recordflow.sinks.text import key_value_line, write_buckets, write_rejects, write_sorted_lines
from recordflow.sources.lines import read_job_lines, read_table

TRAFFIC_TABLE = "traffic_log"
HOST_FIELD = 4

#: Prefixes and buckets of a second set of carriers.
ALTERNATIVE_ROUTES = {"133": 0, "166": 1, "188": 2, "144": 3}

# Largest |milliseconds| whose microsecond timestamp still fits in 64 bits.
_MAX_EPOCH_MS = 9_223_372_036_854_775


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse every line: adds ``n_fields, phone, device, host, up, down, status, record_ms, reason, total``.

    ``reason`` is null for a valid line, else ``too_few_fields`` (under three
    fields) or ``bad_amount`` (an amount that is not a 32-bit integer).
    ``record_ms`` is field 0 when it is an optional-sign run of ASCII digits.
    Each line is split once, whatever is taken from it.
    """
    fields = with_split_fields(lines, "value", "\t", runs=True, extract={
        "n_fields": F.size,
        "phone": lambda f: F.when(F.size(f) >= 3, F.get(f, 1)),
        "device": lambda f: F.when(F.size(f) >= 5, F.get(f, 2)),
        "host": lambda f: F.get(f, HOST_FIELD),
        "_up_text": lambda f: F.when(F.size(f) >= 3, F.try_element_at(f, F.lit(-3))),
        "_down_text": lambda f: F.when(F.size(f) >= 3, F.try_element_at(f, F.lit(-2))),
        "status": lambda f: F.try_element_at(f, F.lit(-1)),
        "_time_text": lambda f: F.get(f, 0),
    })
    parsed = fields.select(
        *lines.columns, "n_fields", "phone", "device", "host",
        parse_int32("_up_text").alias("up"),
        parse_int32("_down_text").alias("down"),
        "status",
        parse_ascii_long("_time_text").alias("record_ms"),
    )
    return parsed.withColumn(
        "reason",
        F.when(F.col("n_fields") < 3, F.lit("too_few_fields"))
        .when(F.col("up").isNull() | F.col("down").isNull(), F.lit("bad_amount")),
    ).withColumn("total", F.col("up").cast("bigint") + F.col("down").cast("bigint"))


_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000


def has_record_time(ms: str = "record_ms"):
    """Whether a record's epoch milliseconds lie in the range of timestamps; false for null."""
    return F.coalesce(F.col(ms).between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), F.lit(False))


def record_time(ms: str = "record_ms"):
    """Record time as a timestamp, null when out of the representable range."""
    return F.when(has_record_time(ms), F.timestamp_millis(F.col(ms)))


def _floor_ms(ms: str, unit: int):
    c = F.col(ms)
    return int_div(c - F.pmod(c, F.lit(unit)), F.lit(unit))


def record_day(ms: str = "record_ms"):
    """UTC calendar date of an epoch-milliseconds column, whatever the session time zone."""
    return F.when(has_record_time(ms),
                  F.date_from_unix_date(_floor_ms(ms, _MS_PER_DAY).cast("int")))


def record_hour(ms: str = "record_ms"):
    """Start of the UTC hour of an epoch-milliseconds column, as a timestamp."""
    return F.when(has_record_time(ms),
                  F.timestamp_millis(_floor_ms(ms, _MS_PER_HOUR) * _MS_PER_HOUR))


def valid_lines(lines: DataFrame, *cols: str) -> DataFrame:
    """Valid lines, one row per (file, byte_offset), with the requested parsed columns.

    Copies of a row agree in every column, so the narrow projection is
    deduplicated as a whole: a hash aggregate combined inside each task.
    """
    keep = ["file", "byte_offset", *[c for c in cols if c not in ("file", "byte_offset")]]
    parsed = parse_records(lines).where(F.col("reason").isNull())
    return parsed.select(*keep).distinct()


def malformed_lines(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, value, reason`` for every line the totals jobs cannot use."""
    parsed = parse_records(lines).where(F.col("reason").isNotNull())
    return parsed.select("file", "byte_offset", "value", "reason").distinct()


def log_fields(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, phone, up, down, total`` per valid line."""
    return valid_lines(lines, "phone", "up", "down", "total")


def phone_totals(lines: DataFrame) -> DataFrame:
    """``phone, total``: 64-bit sum of up + down over each phone's valid lines."""
    return sum_by_key(valid_lines(lines, "phone", "total"), "phone", "total")


def prefix_totals(lines: DataFrame, routes: dict[str, int] | None = None,
                  default: int = DEFAULT_BUCKET) -> DataFrame:
    """``bucket, phone, total``: phone totals with the routing bucket of each phone's prefix."""
    totals = phone_totals(lines)
    return totals.select(route_by_prefix("phone", routes, default).alias("bucket"), "phone", "total")


def distinct_record_totals(lines: DataFrame) -> DataFrame:
    """``phone, total, records``: totals where identical text in one file counts once."""
    parsed = parse_records(lines).where(F.col("reason").isNull())
    distinct = parsed.select("file", "value", "phone", "total").distinct()
    return distinct.groupBy("phone").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("records")
    )


def _timed(lines: DataFrame, *cols: str) -> DataFrame:
    """Valid lines with a readable record time: adds ``ts``, ``day`` and ``hour`` (UTC)."""
    v = valid_lines(lines, "record_ms", *cols).where(has_record_time())
    return v.select(*v.columns, record_time().alias("ts"), record_day().alias("day"),
                    record_hour().alias("hour"))


def daily_totals(lines: DataFrame) -> DataFrame:
    """``phone, day, lines, total`` with the day of each record's own UTC time."""
    v = _timed(lines, "phone", "total")
    return v.groupBy("phone", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total")
    )


def hourly_volume(lines: DataFrame) -> DataFrame:
    """``hour, lines, phones, total`` per UTC hour of record time.

    Lines are first combined per (hour, phone), so distinct phones are a plain
    count of the second aggregate and no row-doubling distinct plan is needed.
    """
    v = _timed(lines, "phone", "total")
    per_phone = v.groupBy("hour", "phone").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total")
    )
    return per_phone.groupBy("hour").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("phones"),
        F.sum("total").alias("total"),
    )


def status_counts(lines: DataFrame) -> DataFrame:
    """``status, lines, total`` per last field of the record."""
    v = valid_lines(lines, "status", "total")
    return v.groupBy("status").agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total"))


def phone_activity(lines: DataFrame) -> DataFrame:
    """``phone, lines, active_days, first_seen, last_seen`` per phone.

    Combined per (phone, day) first, then per phone: distinct days are a
    plain count of the second aggregate.
    """
    v = _timed(lines, "phone")
    per_day = v.groupBy("phone", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return per_day.groupBy("phone").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def collection_day(file: str = "file"):
    """The collection date written after ``dt=`` in a log file's path."""
    return F.try_to_date(F.regexp_extract(F.col(file), "dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")


def late_records(lines: DataFrame) -> DataFrame:
    """``day, lines, late_lines, max_late_seconds`` per collection day.

    A record is late when its time is before 00:00 UTC of its file's
    collection day; lateness is measured in whole seconds, truncated.
    """
    v = valid_lines(lines, "record_ms").where(has_record_time())
    day = collection_day()
    day_start_ms = F.unix_date(day).cast("bigint") * _MS_PER_DAY
    late_ms = day_start_ms - F.col("record_ms")
    v = v.select(day.alias("day"), late_ms.alias("late_ms"))
    late = F.col("late_ms") > 0
    return v.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(F.when(late, F.floor(F.col("late_ms") / 1000))).cast("bigint").alias(
            "max_late_seconds"
        ),
    )


def prefix_daily(lines: DataFrame) -> DataFrame:
    """``bucket, day, lines, total`` per routing bucket and record day."""
    v = _timed(lines, "phone", "total")
    v = v.select(route_by_prefix("phone").alias("bucket"), "day", "total")
    return v.groupBy("bucket", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total")
    )


def bucket_summary(lines: DataFrame) -> DataFrame:
    """``bucket, phones, lines, total`` per routing bucket.

    Lines are first summed per phone (a combining aggregate), then per bucket,
    so the distinct-phone count never needs a per-bucket set of phones.
    """
    v = valid_lines(lines, "phone", "total")
    per_phone = v.groupBy("phone").agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total"))
    routed = per_phone.withColumn("bucket", route_by_prefix("phone"))
    return routed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("phones"), F.sum("lines").alias("lines"), F.sum("total").alias("total")
    )


def top_phones(lines: DataFrame, k: int = 10) -> DataFrame:
    """``rank, phone, total`` for phones ranked in the top ``k`` by total, ties kept."""
    return top_with_ties(phone_totals(lines), "total", k).select("rank", "phone", "total")


def distinct_phones_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, phones_est``: HyperLogLog++ estimate of distinct phones per record day.

    Copies of a line can't change a distinct count, so they are left in.
    """
    v = parse_records(lines).where(F.col("reason").isNull() & has_record_time()).select("phone", record_day().alias("day"))
    return v.groupBy("day").agg(F.approx_count_distinct("phone", rsd).cast("double").alias("phones_est"))


def heavy_hitters(lines: DataFrame, threshold: float = 0.01) -> DataFrame:
    """``phone, share_est``: phones producing at least ``threshold`` of all valid lines.

    Line counts per phone are combined in each task before the shuffle; the
    grand total is a scalar subquery over the materialised counts, so the log
    is read once and nothing is collected to the driver.
    """
    counts = materialize(count_by_key(valid_lines(lines, "phone"), "phone", out="lines"))
    all_lines = counts.select(F.sum("lines")).scalar()
    share = F.col("lines") / all_lines
    return counts.where(share >= threshold).select("phone", share.alias("share_est"))


def total_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``bucket, p50, p90, p99`` of per-line totals, from mergeable quantile sketches."""
    v = valid_lines(lines, "phone", "total").withColumn("bucket", route_by_prefix("phone"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("bucket").agg(q.alias("q")).select(
        "bucket",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def file_quality(lines: DataFrame) -> DataFrame:
    """Per log file: stored rows, distinct lines, valid and malformed lines, copies and repeats.

    ``copies`` counts rows stored more than once at the same offset (dropped
    by every job); ``repeated_text`` counts lines whose text already appears
    at another offset of the same file (retransmits, kept by the totals).
    One pass: rows are first grouped per line, then per file, both
    combining aggregates.
    """
    parsed = parse_records(lines).select("file", "byte_offset", "value", "reason")
    per_line = parsed.groupBy("file", "byte_offset", "value", "reason").agg(
        F.count(F.lit(1)).alias("_stored")
    )
    reason = F.col("reason")
    return per_line.groupBy("file").agg(
        F.sum("_stored").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("valid_lines"),
        F.count(F.when(reason == "too_few_fields", 1)).alias("too_few_fields"),
        F.count(F.when(reason == "bad_amount", 1)).alias("bad_amount"),
        (F.sum("_stored") - F.count(F.lit(1))).alias("copies"),
        (F.count(F.lit(1)) - F.count_distinct("value")).alias("repeated_text"),
    )


def device_groups(lines: DataFrame) -> DataFrame:
    """``phone, group_phone, group_size``: phones linked through shared devices, transitively.

    Phones and devices are the nodes of one graph (kept apart by a one-letter
    tag, so equal texts stay different nodes) with an edge per valid line of
    five or more fields.  Each phone gets the smallest phone of its connected
    component and the number of phones in it.
    """
    v = valid_lines(lines, "phone", "device", "n_fields").where(F.col("n_fields") >= 5)
    edges = v.select(
        F.concat(F.lit("p"), "phone").alias("src"), F.concat(F.lit("d"), "device").alias("dst")
    ).distinct()
    comp = connected_components(edges)
    phones = comp.where(F.col("node").startswith("p")).select(
        F.substring("node", 2, 1 << 30).alias("phone"), "component"
    )
    # Saved, so that both sides of the join have an exchange of their own and a large group can be split.
    groups = save(phones.groupBy("component").agg(
        F.min("phone").alias("group_phone"), F.count(F.lit(1)).alias("group_size")
    ))
    return phones.join(groups, "component").select("phone", "group_phone", "group_size")


# ---- queries over a folder of tables ------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRAFFIC_TABLE)


def traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bytes per phone."""
    return phone_totals(_log(spark, tables_dir))


def traffic_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone totals with their routing bucket."""
    return prefix_totals(_log(spark, tables_dir))


def traffic_by_custom_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone totals routed by another prefix table than the usual one."""
    return prefix_totals(_log(spark, tables_dir), ALTERNATIVE_ROUTES)


def traffic_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of every valid line."""
    return log_fields(_log(spark, tables_dir))


def traffic_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable line with its reason."""
    return malformed_lines(_log(spark, tables_dir))


def traffic_totals_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone totals counting identical text within a file once."""
    return distinct_record_totals(_log(spark, tables_dir))


def traffic_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bytes per phone and record day."""
    return daily_totals(_log(spark, tables_dir))


def traffic_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, phones and bytes per record hour."""
    return hourly_volume(_log(spark, tables_dir))


def traffic_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bytes per status code."""
    return status_counts(_log(spark, tables_dir))


def traffic_phone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity summary per phone."""
    return phone_activity(_log(spark, tables_dir))


def traffic_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records per collection day."""
    return late_records(_log(spark, tables_dir))


def traffic_prefix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bytes per routing bucket and record day."""
    return prefix_daily(_log(spark, tables_dir))


def traffic_bucket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones, lines and bytes per routing bucket."""
    return bucket_summary(_log(spark, tables_dir))


def traffic_top_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest phones, ties at the cut included."""
    return top_phones(_log(spark, tables_dir), 10)


def traffic_approx_distinct_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct phones per record day."""
    return distinct_phones_per_day(_log(spark, tables_dir))


def traffic_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones with at least one percent of all valid lines."""
    return heavy_hitters(_log(spark, tables_dir))


def traffic_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-line total quantiles per routing bucket."""
    return total_quantiles(_log(spark, tables_dir))


def traffic_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality summary per traffic log file."""
    return file_quality(_log(spark, tables_dir))


def device_phone_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones grouped by shared devices."""
    return device_groups(_log(spark, tables_dir))


def traffic_usage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones segmented by volume, activity hours and statuses (k-means, four segments)."""
    from recordflow.models.clustering import phone_behaviour, segments

    timed = _timed(_log(spark, tables_dir), "phone", "total", "status")
    return segments(phone_behaviour(timed))


# ---- batch jobs ---------------------------------------------------------------------


def _check_malformed(lines: DataFrame, on_malformed: str) -> None:
    """Let malformed lines pass (``set_aside``) or stop the job on the first one (``fail``)."""
    if on_malformed == "fail":
        bad = malformed_lines(lines).limit(1).collect()
        if bad:
            r = bad[0]
            raise ValueError(f"malformed line {r.file}@{r.byte_offset}: {r.reason}")
    elif on_malformed != "set_aside":
        raise ValueError("on_malformed must be 'set_aside' or 'fail'")


def run_traffic_totals(spark: SparkSession, input_path: str, output_path: str,
                       rejects_path: str | None = None, on_malformed: str = "set_aside", text: bool = False) -> DataFrame:
    """Job: write ``phone<TAB>total`` sorted by phone; malformed lines are kept by ``write_rejects``.

    ``text`` reads text files in place of a line table.
    """
    lines = read_job_lines(spark, input_path, text)
    _check_malformed(lines, on_malformed)
    totals = phone_totals(lines)
    write_sorted_lines(totals, key_value_line("phone", "total"), output_path, "phone")
    write_rejects(malformed_lines(lines), output_path, rejects_path)
    return totals


def run_traffic_by_prefix(spark: SparkSession, input_path: str, output_path: str,
                          rejects_path: str | None = None, on_malformed: str = "set_aside",
                          routes: dict[str, int] | None = None, default: int = DEFAULT_BUCKET,
                          text: bool = False) -> DataFrame:
    """Job: one ``bucket=N`` folder per non-empty bucket of ``phone<TAB>total`` lines sorted by phone.

    Malformed lines are kept by ``write_rejects``; ``text`` reads text files in place of a line table.
    """
    lines = read_job_lines(spark, input_path, text)
    _check_malformed(lines, on_malformed)
    routed = prefix_totals(lines, routes, default)
    write_buckets(routed, key_value_line("phone", "total"), output_path, "bucket", "phone")
    write_rejects(malformed_lines(lines), output_path, rejects_path)
    return routed


# ---- the same queries as DuckDB SQL over the traffic_log table, used by the tests ----

_DIGITS = f"'{UNICODE_DIGITS}', '{ASCII_DIGITS_FOR_UNICODE}'"

_VALID_TRAFFIC_SQL = f"""
WITH lines AS (
  SELECT DISTINCT file, byte_offset, value FROM traffic_log
), split AS (
  SELECT file, byte_offset, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(rtrim(value, chr(9)), '\\t+') END AS f
  FROM lines
), texts AS (
  SELECT *, len(f) AS n,
         translate(f[len(f) - 2], {_DIGITS}) AS up_t,
         translate(f[len(f) - 1], {_DIGITS}) AS down_t
  FROM split
), parsed AS (
  SELECT file, byte_offset, value, n, f[2] AS phone, f[len(f)] AS status,
         CASE WHEN n >= 3 AND regexp_full_match(up_t, '[+-]?[0-9]+')
              THEN try_cast(up_t AS INTEGER) END AS up,
         CASE WHEN n >= 3 AND regexp_full_match(down_t, '[+-]?[0-9]+')
              THEN try_cast(down_t AS INTEGER) END AS down,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+')
              THEN try_cast(f[1] AS BIGINT) END AS record_ms
  FROM texts
), valid AS (
  SELECT *, up::BIGINT + down::BIGINT AS total,
         CASE substr(phone, 1, 3) WHEN '134' THEN 0 WHEN '135' THEN 1 WHEN '136' THEN 2
              WHEN '138' THEN 3 ELSE 4 END AS bucket
  FROM parsed WHERE n >= 3 AND up IS NOT NULL AND down IS NOT NULL
), timed AS (
  SELECT *, epoch_ms(record_ms) AS ts,
         DATE '1970-01-01' + CAST(floor(record_ms / 86400000.0) AS INTEGER) AS day,
         epoch_ms(CAST(floor(record_ms / 3600000.0) AS BIGINT) * 3600000) AS hour
  FROM valid WHERE record_ms IS NOT NULL
)"""

TRAFFIC_TOTALS_SQL = _VALID_TRAFFIC_SQL + """
SELECT phone, sum(total)::BIGINT AS total FROM valid GROUP BY phone"""

TRAFFIC_BY_PREFIX_SQL = _VALID_TRAFFIC_SQL + """
SELECT bucket, phone, sum(total)::BIGINT AS total FROM valid GROUP BY bucket, phone"""

TRAFFIC_LOG_FIELDS_SQL = _VALID_TRAFFIC_SQL + """
SELECT file, byte_offset, phone, up, down, total FROM valid"""

TRAFFIC_MALFORMED_LINES_SQL = _VALID_TRAFFIC_SQL + """
SELECT file, byte_offset, value,
       CASE WHEN n < 3 THEN 'too_few_fields' ELSE 'bad_amount' END AS reason
FROM parsed WHERE n < 3 OR up IS NULL OR down IS NULL"""

TRAFFIC_TOTALS_DISTINCT_RECORDS_SQL = _VALID_TRAFFIC_SQL + """
, records AS (SELECT DISTINCT file, value, phone, total FROM valid)
SELECT phone, sum(total)::BIGINT AS total, count(*) AS records FROM records GROUP BY phone"""

TRAFFIC_DAILY_TOTALS_SQL = _VALID_TRAFFIC_SQL + """
SELECT phone, day, count(*) AS lines, sum(total)::BIGINT AS total FROM timed GROUP BY phone, day"""

TRAFFIC_HOURLY_VOLUME_SQL = _VALID_TRAFFIC_SQL + """
SELECT hour, count(*) AS lines, count(DISTINCT phone) AS phones, sum(total)::BIGINT AS total
FROM timed GROUP BY hour"""

TRAFFIC_STATUS_COUNTS_SQL = _VALID_TRAFFIC_SQL + """
SELECT status, count(*) AS lines, sum(total)::BIGINT AS total FROM valid GROUP BY status"""

TRAFFIC_PHONE_ACTIVITY_SQL = _VALID_TRAFFIC_SQL + """
SELECT phone, count(*) AS lines, count(DISTINCT day) AS active_days,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM timed GROUP BY phone"""

TRAFFIC_LATE_RECORDS_SQL = _VALID_TRAFFIC_SQL + """
, days AS (
  SELECT try_cast(regexp_extract(file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day,
         record_ms
  FROM valid WHERE record_ms IS NOT NULL
), late AS (SELECT day, epoch_ms(day::TIMESTAMP) - record_ms AS late_ms FROM days)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE late_ms > 0) AS late_lines,
       max(CASE WHEN late_ms > 0 THEN late_ms // 1000 END) AS max_late_seconds
FROM late GROUP BY day"""

TRAFFIC_PREFIX_DAILY_SQL = _VALID_TRAFFIC_SQL + """
SELECT bucket, day, count(*) AS lines, sum(total)::BIGINT AS total FROM timed GROUP BY bucket, day"""

TRAFFIC_BUCKET_SUMMARY_SQL = _VALID_TRAFFIC_SQL + """
SELECT bucket, count(DISTINCT phone) AS phones, count(*) AS lines, sum(total)::BIGINT AS total
FROM valid GROUP BY bucket"""

TRAFFIC_TOP_PHONES_SQL = _VALID_TRAFFIC_SQL + """
, totals AS (SELECT phone, sum(total)::BIGINT AS total FROM valid GROUP BY phone),
ranked AS (SELECT CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS rank, phone, total FROM totals)
SELECT rank, phone, total FROM ranked WHERE rank <= 10"""

TRAFFIC_FILE_QUALITY_SQL = _VALID_TRAFFIC_SQL + """
, stored AS (SELECT file, count(*) AS rows FROM traffic_log GROUP BY file),
per_file AS (
  SELECT file, count(*) AS lines,
         count(*) FILTER (WHERE n >= 3 AND up IS NOT NULL AND down IS NOT NULL) AS valid_lines,
         count(*) FILTER (WHERE n < 3) AS too_few_fields,
         count(*) FILTER (WHERE n >= 3 AND (up IS NULL OR down IS NULL)) AS bad_amount,
         count(*) - count(DISTINCT value) AS repeated_text
  FROM parsed GROUP BY file
)
SELECT p.file, s.rows, p.lines, p.valid_lines, p.too_few_fields, p.bad_amount,
       s.rows - p.lines AS copies, p.repeated_text
FROM per_file p JOIN stored s USING (file)"""
