"""Days-to-repair jobs over an appliance service-order export (UTF-8 CSV lines).

Each row is one line of an export file (file, byte_offset, value); the line
at byte offset 0 is a header.  Records are split on every comma with quotes
protecting nothing.  Field 5 is the installation date, field 6 the repair
appointment date, field 13 the brand and field 26 the service type.

A line is used when it has at least 27 fields, both dates have at least two
characters, its service type mentions repair (维修) and both dates read
leniently.  ``used_days`` is the appointment minus the installation date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.dates import DATE_PREFIX, days_between, lenient_date
from recordflow.operators.aggregates import int_div
from recordflow.operators.ordering import (
    carry_forward,
    last_label_per_score,
    ranked,
    ranking_snapshots,
)
from recordflow.operators.records import extract_delimited
from recordflow.session import checkpoint_dir
from recordflow.sinks.text import formatted_line, write_named_report, write_rejects, write_sorted_lines
from recordflow.sources.lines import read_job_lines, read_table, read_text_lines, skip_header

SERVICE_TABLE = "service_lines"
MIN_FIELDS = 27
# service types holding this text are repairs
REPAIR_MARK = "维修"
# brand whose presence in the ranking triggers a snapshot
DEFAULT_SENTINEL = "雪岭"


def parse_orders(lines: DataFrame) -> DataFrame:
    """Split and classify every non-header line.

    Adds ``n_fields, installed_text, appointment_text, brand, service_type``,
    the lenient dates ``installed, appointment``, ``used_days`` and
    ``reason``: null for a used line, else the first rule it fails.
    """
    parsed = extract_delimited(skip_header(lines), "value", {
        "region": 2,
        "category": 4,
        "installed_text": 5,
        "appointment_text": 6,
        "channel": 9,
        "brand": 13,
        "service_type": 26,
    })
    parsed = parsed.withColumn("installed", lenient_date("installed_text")).withColumn(
        "appointment", lenient_date("appointment_text")
    )
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("too_few_fields"))
        .when((F.length("installed_text") < 2) | (F.length("appointment_text") < 2),
              F.lit("short_date"))
        .when(~F.col("service_type").contains(REPAIR_MARK), F.lit("not_repair"))
        .when(F.col("installed").isNull() | F.col("appointment").isNull(), F.lit("bad_date"))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "used_days", days_between("installed", "appointment")
    )


def repairs(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, brand, service_type, appointment, used_days`` per used line."""
    return parse_orders(lines).where(F.col("reason").isNull()).select(
        "file", "byte_offset", "brand", "service_type", "appointment",
        F.col("used_days").cast("int").alias("used_days"),
    )


def _brand_means(rows: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return rows.groupBy("brand").agg(
        n.alias("repairs"), int_div(F.sum("used_days"), n).alias("avg_days")
    )


def brand_ranking(lines: DataFrame) -> DataFrame:
    """``brand, repairs, avg_days, position``: mean days per brand, fastest first.

    Means are truncated toward zero; ties stay and are ordered by brand.
    """
    return ranked(_brand_means(repairs(lines)), "avg_days", "brand")


def last_tie_ranking(lines: DataFrame) -> DataFrame:
    """``avg_days, brand, position``: brands with equal means collapse to the greatest brand."""
    collapsed = last_label_per_score(_brand_means(repairs(lines)), "avg_days", "brand")
    return ranked(collapsed, "avg_days").select("avg_days", "brand", "position")


def snapshots(lines: DataFrame, sentinel: str = DEFAULT_SENTINEL) -> DataFrame:
    """``as_of, position, brand, avg_days``: the ranking after each visit holding ``sentinel``."""
    means = _brand_means(repairs(lines))
    return ranking_snapshots(means, "brand", "avg_days", sentinel).select(
        "as_of", "position", "brand", "avg_days"
    )


def carry_ranking(lines: DataFrame) -> DataFrame:
    """``brand, repairs, avg_days`` where an unreadable date reuses the file's previous day count.

    Lines failing only the date reading stay; they take the ``used_days`` of
    the nearest earlier readable line of the same file, or 0.
    """
    parsed = parse_orders(lines).where(
        F.col("reason").isNull() | (F.col("reason") == "bad_date")
    )
    own = parsed.select(
        "file", "byte_offset", "brand",
        F.when(F.col("reason").isNull(), F.col("used_days")).alias("own_days"),
    )
    filled = carry_forward(own, "own_days", "used_days", by="file", order="byte_offset", initial=0)
    return _brand_means(filled)


def by_brand_type(lines: DataFrame) -> DataFrame:
    """``brand, service_type, repairs, avg_days``."""
    n = F.count(F.lit(1))
    return repairs(lines).groupBy("brand", "service_type").agg(
        n.alias("repairs"), int_div(F.sum("used_days"), n).alias("avg_days")
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """``brand, month, repairs, avg_days`` by month of the appointment."""
    n = F.count(F.lit(1))
    rows = repairs(lines).withColumn("month", F.trunc("appointment", "month"))
    return rows.groupBy("brand", "month").agg(
        n.alias("repairs"), int_div(F.sum("used_days"), n).alias("avg_days")
    )


def day_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``brand, p50, p90`` of used days, from mergeable quantile sketches."""
    q = F.percentile_approx("used_days", [0.5, 0.9], accuracy)
    return repairs(lines).groupBy("brand").agg(q.alias("q")).select(
        "brand", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def survival_by_brand(lines: DataFrame) -> DataFrame:
    """``brand, days, repairs, at_risk, unrepaired``: the share of appliances without a repair after each number of days.

    Every order with two readable dates, in this sequence, is an appliance that
    was repaired or, with another service type, last seen unrepaired after
    ``days``.  ``at_risk`` had not been repaired before; ``unrepaired`` is the
    product-limit estimate of Kaplan and Meier.  Orders are first counted per
    brand and day, so a brand has no more rows than there are days.
    """
    repaired = F.col("service_type").contains(REPAIR_MARK)
    seen = parse_orders(lines).where((F.col("n_fields") >= MIN_FIELDS) & (F.col("used_days") >= 0))
    counts = seen.groupBy("brand", F.col("used_days").cast("int").alias("days")).agg(
        F.count(F.when(repaired, 1)).alias("repairs"), F.count(F.lit(1)).alias("_seen"))
    later = Window.partitionBy("brand").orderBy(F.col("days").desc())
    until = Window.partitionBy("brand").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("_seen").over(later)).where("repairs > 0")
    return at_risk.select("brand", "days", "repairs", "at_risk", F.product(1 - F.col("repairs") / F.col("at_risk")).over(until).alias("unrepaired"))


def rejects(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, reason`` for every non-header line the ranking does not use."""
    return parse_orders(lines).where(F.col("reason").isNotNull()).select(
        "file", "byte_offset", "reason"
    )


def fields(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, n_fields, installed, appointment, brand, service_type`` (texts)."""
    return parse_orders(lines).select(
        "file", "byte_offset", "n_fields",
        F.col("installed_text").alias("installed"),
        F.col("appointment_text").alias("appointment"),
        "brand", "service_type",
    )


def dates(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, installed, appointment`` read as dates, for lines with 7+ fields."""
    return parse_orders(lines).where(F.col("n_fields") >= 7).select(
        "file", "byte_offset", "installed", "appointment"
    )


def repeated_records(lines: DataFrame) -> DataFrame:
    """``value, copies, files`` for non-header lines exported twice or more."""
    per_file = skip_header(lines).groupBy("value", "file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("value").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files")
    ).where(F.col("copies") >= 2)


# ---- queries over a folder of tables ------------------------------------------------


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SERVICE_TABLE)


def days_to_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days to repair per brand, ranked."""
    return brand_ranking(_orders(spark, tables_dir))


def days_to_repair_last_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking where tied brands collapse to the last brand."""
    return last_tie_ranking(_orders(spark, tables_dir))


def repair_ranking_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking snapshots holding the default sentinel brand."""
    return snapshots(_orders(spark, tables_dir), DEFAULT_SENTINEL)


def days_to_repair_carry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking with unreadable dates carried forward."""
    return carry_ranking(_orders(spark, tables_dir))


def repair_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days to repair per used line."""
    return repairs(_orders(spark, tables_dir)).select("file", "byte_offset", "brand", "used_days")


def repair_days_by_brand_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days per brand and service type."""
    return by_brand_type(_orders(spark, tables_dir))


def repair_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs and mean days per brand and appointment month."""
    return monthly_trend(_orders(spark, tables_dir))


def repair_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days per brand."""
    return day_quantiles(_orders(spark, tables_dir))


def repair_survival_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each brand's appliances still without a repair, by days since installation."""
    return survival_by_brand(_orders(spark, tables_dir))


def service_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused service lines with the first failed rule."""
    return rejects(_orders(spark, tables_dir))


def service_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional fields of every service line."""
    return fields(_orders(spark, tables_dir))


def lenient_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installation and appointment dates read leniently."""
    return dates(_orders(spark, tables_dir))


def repeated_service_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service records exported more than once."""
    return repeated_records(_orders(spark, tables_dir))


def days_to_repair_sharded_report(spark: SparkSession, tables_dir: str, shards: int = 4) -> DataFrame:
    """``brand, avg_days, position, file``: the ranking's report over several files, read back."""
    folder = f"{checkpoint_dir(spark)}/report-{uuid.uuid4().hex}"
    ranking = brand_ranking(_orders(spark, tables_dir))
    write_named_report(ranking, formatted_line("brand", "avg_days", sep=" "), folder, "position", shards=shards)
    return read_report(spark, folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a named report in file-name order: ``brand, avg_days, position, file``.

    A report has one line per brand.
    """
    lines = read_text_lines(spark, folder, numbered=True).withColumn("file", F.substring_index("file", "/", -1))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = lines.groupBy("file").agg(F.count(F.lit(1)).alias("_n"))
    files = files.select("file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(files, "file").select(
        F.regexp_extract("value", r"(?s)^(.*) [^ ]*\z", 1).alias("brand"),
        F.substring_index("value", " ", -1).cast("bigint").alias("avg_days"),
        (F.col("_before") + F.col("line_no")).cast("int").alias("position"), "file",
    )


# ---- batch jobs ---------------------------------------------------------------------


def run_days_to_repair(spark: SparkSession, input_path: str, output_path: str,
                       prefix: str = "myout_", shards: int = 1, rejects_path: str | None = None,
                       text: bool = False) -> DataFrame:
    """Job: write the brand ranking as ``brand avg_days`` lines in report files ``myout_0000N``.

    Lines that the ranking does not use are kept by ``write_rejects``; ``text``
    reads text files in place of a line table.
    """
    lines = read_job_lines(spark, input_path, text)
    ranking = brand_ranking(lines)
    write_named_report(ranking, formatted_line("brand", "avg_days", sep=" "), output_path,
                       "position", prefix=prefix, shards=shards)
    write_rejects(rejects(lines), output_path, rejects_path)
    return ranking


def run_ranking_snapshots(spark: SparkSession, input_path: str, output_path: str,
                          sentinel: str = DEFAULT_SENTINEL, text: bool = False) -> DataFrame:
    """Job: write each snapshot as ``brand avg_days`` lines followed by a blank line.

    Snapshots come in visit order.  The blank line is a row of its own that
    sorts after its snapshot's entries.
    """
    means = _brand_means(repairs(read_job_lines(spark, input_path, text)))
    snaps = ranking_snapshots(means, "brand", "avg_days", sentinel)
    entries = snaps.select("visit", "position", formatted_line("brand", "avg_days").alias("line"))
    blanks = snaps.select("visit").distinct().select(
        "visit", F.lit(2**31 - 1).alias("position"), F.lit("").alias("line")
    )
    out = entries.unionByName(blanks)
    write_sorted_lines(out, F.col("line"), output_path, "visit", "position")
    return snaps


# ---- the same queries as DuckDB SQL over the service_lines table, used by the tests ----


def _lenient_date_sql(col: str) -> str:
    yt = f"regexp_extract({col}, '{DATE_PREFIX}', 1)"
    mt = f"CAST(regexp_extract({col}, '{DATE_PREFIX}', 2) AS INTEGER)"
    dt = f"CAST(regexp_extract({col}, '{DATE_PREFIX}', 3) AS INTEGER)"
    year = (f"CASE WHEN length({yt}) = 2 THEN CASE WHEN CAST({yt} AS INTEGER) >= 50 "
            f"THEN 1900 + CAST({yt} AS INTEGER) ELSE 2000 + CAST({yt} AS INTEGER) END "
            f"ELSE CAST({yt} AS INTEGER) END")
    return (f"CASE WHEN regexp_matches({col}, '{DATE_PREFIX}') THEN "
            f"CAST(make_date({year}, 1, 1) + to_months({mt} - 1) + to_days({dt} - 1) AS DATE) END")


_SERVICE_SQL = f"""
WITH body AS (
  SELECT file, byte_offset, value FROM service_lines WHERE byte_offset > 0
), split AS (
  SELECT *, CASE WHEN value = '' THEN ['']
                 WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM body
), parsed AS (
  SELECT file, byte_offset, value, len(f) AS n_fields, f[6] AS installed_text,
         f[7] AS appointment_text, f[14] AS brand, f[27] AS service_type
  FROM split
), dated AS (
  SELECT *, {_lenient_date_sql('installed_text')} AS installed,
            {_lenient_date_sql('appointment_text')} AS appointment
  FROM parsed
), classified AS (
  SELECT *, CASE WHEN n_fields < 27 THEN 'too_few_fields'
                 WHEN length(installed_text) < 2 OR length(appointment_text) < 2 THEN 'short_date'
                 WHEN NOT contains(service_type, '{REPAIR_MARK}') THEN 'not_repair'
                 WHEN installed IS NULL OR appointment IS NULL THEN 'bad_date' END AS reason,
            CAST(appointment - installed AS INTEGER) AS used_days
  FROM dated
), used AS (SELECT * FROM classified WHERE reason IS NULL)"""

SERVICE_FIELDS_SQL = _SERVICE_SQL + """
SELECT file, byte_offset, n_fields, installed_text AS installed,
       appointment_text AS appointment, brand, service_type FROM parsed"""

LENIENT_DATES_SQL = _SERVICE_SQL + """
SELECT file, byte_offset, installed, appointment FROM dated WHERE n_fields >= 7"""

REPAIR_DAYS_SQL = _SERVICE_SQL + """
SELECT file, byte_offset, brand, used_days FROM used"""

SERVICE_REJECTS_SQL = _SERVICE_SQL + """
SELECT file, byte_offset, reason FROM classified WHERE reason IS NOT NULL"""

DAYS_TO_REPAIR_SQL = _SERVICE_SQL + """
, means AS (
  SELECT brand, count(*) AS repairs, trunc(sum(used_days) / count(*))::BIGINT AS avg_days
  FROM used GROUP BY brand
)
SELECT brand, repairs, avg_days,
       CAST(row_number() OVER (ORDER BY avg_days, brand) - 1 AS INTEGER) AS position
FROM means"""

DAYS_TO_REPAIR_LAST_TIE_SQL = _SERVICE_SQL + """
, means AS (
  SELECT brand, trunc(sum(used_days) / count(*))::BIGINT AS avg_days FROM used GROUP BY brand
), collapsed AS (SELECT avg_days, max(brand) AS brand FROM means GROUP BY avg_days)
SELECT avg_days, brand, CAST(row_number() OVER (ORDER BY avg_days) - 1 AS INTEGER) AS position
FROM collapsed"""

DAYS_TO_REPAIR_CARRY_SQL = _SERVICE_SQL + """
, kept AS (
  SELECT file, byte_offset, brand,
         CASE WHEN reason IS NULL THEN used_days END AS own_days
  FROM classified WHERE reason IS NULL OR reason = 'bad_date'
), filled AS (
  SELECT brand, coalesce(last_value(own_days IGNORE NULLS) OVER (
           PARTITION BY file ORDER BY byte_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS used_days
  FROM kept
)
SELECT brand, count(*) AS repairs, trunc(sum(used_days) / count(*))::BIGINT AS avg_days
FROM filled GROUP BY brand"""

REPAIR_DAYS_BY_BRAND_TYPE_SQL = _SERVICE_SQL + """
SELECT brand, service_type, count(*) AS repairs,
       trunc(sum(used_days) / count(*))::BIGINT AS avg_days
FROM used GROUP BY brand, service_type"""

REPAIR_MONTHLY_TREND_SQL = _SERVICE_SQL + """
SELECT brand, CAST(date_trunc('month', appointment) AS DATE) AS month, count(*) AS repairs,
       trunc(sum(used_days) / count(*))::BIGINT AS avg_days
FROM used GROUP BY brand, month"""

REPAIR_SURVIVAL_BY_BRAND_SQL = _SERVICE_SQL + """
, counts AS (
  SELECT brand, used_days AS days, count(*) AS seen,
         count(*) FILTER (WHERE contains(service_type, '维修')) AS repairs
  FROM classified WHERE n_fields >= 27 AND used_days >= 0 GROUP BY brand, used_days
), risk AS (
  SELECT *, sum(seen) OVER (PARTITION BY brand ORDER BY days DESC)::BIGINT AS at_risk FROM counts
)
SELECT brand, days, repairs, at_risk,
       product(1 - repairs / at_risk) OVER (PARTITION BY brand ORDER BY days) AS unrepaired
FROM risk WHERE repairs > 0"""

REPEATED_SERVICE_RECORDS_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT file) AS files
FROM service_lines WHERE byte_offset > 0 GROUP BY value HAVING count(*) >= 2"""


# ---- days-to-repair prediction --------------------------------------------------------

REPAIR_FEATURES = ["region", "category", "channel", "brand"]


def repair_training_rows(lines: DataFrame) -> DataFrame:
    """Used repair lines with their features and ``used_days`` label."""
    return parse_orders(lines).where(F.col("reason").isNull()).select(
        "file", "byte_offset", *REPAIR_FEATURES, F.col("used_days").cast("int").alias("used_days")
    )


def run_repair_days_prediction(spark: SparkSession, input_path: str, model_path: str,
                               report_path: str | None = None) -> DataFrame:
    """Job: train the days-to-repair model, save it, and write the held-out error report."""
    from recordflow.models.regression import train_and_predict

    rows = repair_training_rows(spark.read.parquet(input_path))
    predictions, report = train_and_predict(rows, REPAIR_FEATURES, "used_days", model_path)
    if report_path:
        report.write.mode("overwrite").json(report_path)
    return predictions.select("file", "byte_offset", "used_days", "predicted")


def repair_days_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out days-to-repair predictions; model and error report are saved under the checkpoint folder."""
    import uuid

    from recordflow.session import checkpoint_dir

    run = f"{checkpoint_dir(spark)}/repair_days_model/{uuid.uuid4().hex}"
    return run_repair_days_prediction(
        spark, f"{tables_dir.rstrip('/')}/{SERVICE_TABLE}.parquet", f"{run}/model", f"{run}/report"
    )
