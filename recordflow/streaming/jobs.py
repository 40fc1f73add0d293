"""Structured Streaming jobs over line files arriving in a landing folder.

Each job reads new files with the file source, processes every micro-batch
with the same DataFrame code as the batch jobs (``foreachBatch``) and keeps
its progress in a checkpoint folder, so it can be stopped and restarted at
any time: committed files are never read again, and a micro-batch that was
interrupted is replayed into the very folders it wrote before.

Keyed sums (totals per phone, counts per word) are kept as one small partial
table per micro-batch, folded into a compacted version every few batches,
so a micro-batch costs work in proportion to its own data.  Per-brand repair
sums are upserted: version ``N`` is version ``N-1`` with the arriving files'
contributions replaced.  Appended results (ingested lines,
quarantined lines) are written once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.aggregates import int_div, merge_totals
from recordflow.operators.routing import route_by_prefix
from recordflow.plans import service as service_plan
from recordflow.plans import traffic as traffic_plan
from recordflow.plans import words as words_plan
from recordflow.streaming.tables import (
    append_partial_sum,
    completed_versions,
    read_batch,
    read_batches,
    read_keyed_sum,
    read_latest,
    write_batch,
    write_version,
)

TRAFFIC_SCHEMA = "file string, byte_offset bigint, value string, received_at timestamp"
PROSE_SCHEMA = "file string, byte_offset bigint, value string"
SERVICE_SCHEMA = "file string, byte_offset bigint, value string"

TOTALS_SCHEMA = "phone string, total bigint"
COUNTS_SCHEMA = "word string, n bigint"
CONTRIB_SCHEMA = "file string, part string, brand string, repairs bigint, days bigint"
DELIVERY_SCHEMA = "file string, batch bigint"
DELIVERIES_SCHEMA = "file string, part string, begins boolean, modified timestamp, batch int"
KEYS_SCHEMA = "file string, byte_offset bigint"
WINDOWS_SCHEMA = "bucket int, window_start timestamp, window_end timestamp, lines bigint, total bigint"
NEWEST_SCHEMA = "newest_ms bigint"
BRANDS_SCHEMA = "brand string, repairs bigint, days bigint"
INGESTED_SCHEMA = (
    "file string, byte_offset bigint, phone string, up int, down int, received_at timestamp"
)
QUARANTINE_SCHEMA = "file string, byte_offset bigint, value string, reason string"


def _source(spark: SparkSession, landing: str, schema: str, max_files: int | None) -> DataFrame:
    files = spark.readStream.schema(schema)
    return (files if max_files is None else files.option("maxFilesPerTrigger", max_files)).parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batches_with_files(spark: SparkSession, state: str, files: DataFrame, batch_id: int) -> list[int]:
    """The earlier micro-batches that carried some of ``files``, by the log in ``{state}/deliveries``."""
    earlier = [b for b in completed_versions(spark, f"{state}/deliveries", "batch") if b < batch_id]
    if not earlier:
        return []
    logged = spark.read.schema(DELIVERY_SCHEMA).parquet(*[f"{state}/deliveries/batch={b}" for b in earlier])
    return sorted(r.batch for r in logged.join(files.select("file"), "file").select("batch").distinct().collect())


# ---- traffic totals ------------------------------------------------------------------


def run_traffic_totals_stream(spark: SparkSession, landing: str, state: str, checkpoint: str,
                              max_files: int = 4, compact_every: int = 10) -> None:
    """Keep ``{state}/totals`` (phone, total) current as traffic log files land.

    Malformed lines of each micro-batch go to ``{state}/quarantine``.  A line
    that lands again in a later micro-batch still counts once: ``{state}/keys``
    holds the lines of each batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file").distinct().withColumn("batch", F.lit(batch_id))
        again = _batches_with_files(spark, state, files, batch_id)
        if again:
            keys = spark.read.schema(KEYS_SCHEMA).parquet(*[f"{state}/keys/batch={b}" for b in again])
            batch = batch.join(keys, ["file", "byte_offset"], "left_anti")
        write_batch(batch.select("file", "byte_offset").distinct(), f"{state}/keys", batch_id)
        write_batch(traffic_plan.malformed_lines(batch), f"{state}/quarantine", batch_id)
        partial = traffic_plan.phone_totals(batch)
        append_partial_sum(spark, f"{state}/totals", TOTALS_SCHEMA, partial, "phone", "total",
                           batch_id, compact_every)
        write_batch(files, f"{state}/deliveries", batch_id)

    _run(_source(spark, landing, TRAFFIC_SCHEMA, max_files), handle, checkpoint)


def traffic_totals_table(spark: SparkSession, state: str) -> DataFrame:
    """Current per-phone totals kept by :func:`run_traffic_totals_stream`."""
    return read_keyed_sum(spark, f"{state}/totals", TOTALS_SCHEMA, "phone", "total")


# ---- word counts ---------------------------------------------------------------------


def run_word_count_stream(spark: SparkSession, landing: str, state: str, checkpoint: str,
                          max_files: int = 4, compact_every: int = 10) -> None:
    """Keep ``{state}/counts`` (word, n) current as prose files land."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = words_plan.word_counts(batch)
        append_partial_sum(spark, f"{state}/counts", COUNTS_SCHEMA, partial, "word", "n",
                           batch_id, compact_every)

    _run(_source(spark, landing, PROSE_SCHEMA, max_files), handle, checkpoint)


def word_counts_table(spark: SparkSession, state: str) -> DataFrame:
    """Current word counts kept by :func:`run_word_count_stream`."""
    return read_keyed_sum(spark, f"{state}/counts", COUNTS_SCHEMA, "word", "n")


# ---- ingest with quarantine ----------------------------------------------------------


def run_traffic_ingest_stream(spark: SparkSession, landing: str, state: str, checkpoint: str,
                              max_files: int = 4) -> None:
    """Append parsed valid lines to ``{state}/lines`` and malformed ones to ``{state}/quarantine``.

    A line is its (file, byte_offset): a row delivered twice is stored once,
    within a micro-batch and across micro-batches.  Each batch logs its files
    in ``{state}/deliveries``; only the earlier batches that delivered the same
    files are read back to drop lines already stored.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = traffic_plan.parse_records(batch).select(
            "file", "byte_offset", "value", "received_at", "phone", "up", "down", "reason"
        ).distinct()
        files = batch.select("file").distinct().withColumn("batch", F.lit(batch_id))
        again = _batches_with_files(spark, state, files, batch_id)
        if again:
            stored = [f"{state}/{t}/batch={b}" for b in again for t in ("lines", "quarantine")]
            keys = spark.read.schema(KEYS_SCHEMA).parquet(*stored)
            parsed = parsed.join(keys, ["file", "byte_offset"], "left_anti")
        parsed = parsed.persist()
        valid = parsed.where(F.col("reason").isNull()).select(
            "file", "byte_offset", "phone", "up", "down", "received_at"
        )
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "file", "byte_offset", "value", "reason"
        )
        write_batch(valid, f"{state}/lines", batch_id)
        write_batch(bad, f"{state}/quarantine", batch_id)
        write_batch(files, f"{state}/deliveries", batch_id)
        parsed.unpersist()

    _run(_source(spark, landing, TRAFFIC_SCHEMA, max_files), handle, checkpoint)


def ingested_lines(spark: SparkSession, state: str) -> DataFrame:
    """All lines ingested by :func:`run_traffic_ingest_stream`."""
    return read_batches(spark, f"{state}/lines", INGESTED_SCHEMA)


def quarantined_lines(spark: SparkSession, state: str) -> DataFrame:
    """All malformed lines set aside by :func:`run_traffic_ingest_stream`."""
    return read_batches(spark, f"{state}/quarantine", QUARANTINE_SCHEMA)


# ---- hourly windows with a watermark -------------------------------------------------


def run_traffic_windows_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                               window: str = "1 hour", lateness: str = "1 day",
                               max_files: int | None = None) -> None:
    """Append ``bucket, window_start, window_end, lines, total`` per closed hourly window.

    Windows are by record time; the watermark trails the newest record time
    by ``lateness``, and records older than the watermark when they arrive
    are dropped.  A row stored twice counts once within the watermark.

    A log file holds up to a day, so ``lateness`` must be a day at least for
    files of one day to land in any order.  All files that have landed are read
    as one batch; with ``max_files``, later days may be read before earlier
    ones, and ``lateness`` must cover that too.

    Windows still open are not in the output, and a single record time far
    ahead closes all before it: :func:`run_traffic_window_totals_stream` keeps
    a table of all windows that has neither limit.
    """
    stream = _source(spark, landing, TRAFFIC_SCHEMA, max_files)
    parsed = traffic_plan.parse_records(stream).where(
        F.col("reason").isNull() & F.col("record_ms").isNotNull()
    )
    timed = parsed.select(
        "file", "byte_offset", "total",
        route_by_prefix("phone").alias("bucket"),
        traffic_plan.record_time().alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    deduped = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(
        ["file", "byte_offset"]
    )
    hourly = deduped.groupBy(F.window("event_time", window), "bucket").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total")
    ).select(
        "bucket",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "lines",
        "total",
    )
    query = (hourly.writeStream.outputMode("append").format("parquet")
             .option("path", output).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_traffic_window_totals_stream(spark: SparkSession, landing: str, state: str, checkpoint: str,
                                     window: str = "1 hour", lateness: str = "1 day",
                                     max_files: int | None = None) -> None:
    """Keep ``{state}/windows`` current, open windows included, as traffic log files land.

    Windows are by record time.  Lines more than ``lateness`` older than the
    newest record time of earlier micro-batches are dropped.  Record times after
    the line's own ``received_at`` are wrong clocks: such lines count in their
    window, but make no other line late.  A line that lands again counts once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file").distinct().withColumn("batch", F.lit(batch_id))
        again = _batches_with_files(spark, state, files, batch_id)
        if again:
            keys = spark.read.schema(KEYS_SCHEMA).parquet(*[f"{state}/keys/batch={b}" for b in again])
            batch = batch.join(keys, ["file", "byte_offset"], "left_anti")
        write_batch(batch.select("file", "byte_offset").distinct(), f"{state}/keys", batch_id)

        timed = traffic_plan.parse_records(batch).where(F.col("reason").isNull()).select(
            "file", "byte_offset", "total", "record_ms", "received_at",
            route_by_prefix("phone").alias("bucket"),
            traffic_plan.record_time().alias("event_time"),
        ).where(F.col("event_time").isNotNull())
        write_batch(timed.where("event_time <= received_at").agg(F.max("record_ms").alias("newest_ms")),
                    f"{state}/newest", batch_id)
        earlier = [b for b in completed_versions(spark, f"{state}/newest", "batch") if b < batch_id]
        if earlier:
            newest = spark.read.schema(NEWEST_SCHEMA).parquet(*[f"{state}/newest/batch={b}" for b in earlier])
            newest_ms = newest.agg(F.max("newest_ms")).first()[0]
            if newest_ms is not None:
                watermark = F.timestamp_millis(F.lit(newest_ms)) - F.expr(f"interval {lateness}")
                timed = timed.where(F.col("event_time") >= watermark)
        arrived = timed.dropDuplicates(["file", "byte_offset"]).groupBy(
            "bucket", F.window("event_time", window).alias("window")
        ).agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total")).select(
            "bucket", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "lines", "total",
        )
        windows = read_latest(spark, f"{state}/windows", WINDOWS_SCHEMA, before=batch_id).unionByName(arrived)
        write_version(windows.groupBy("bucket", "window_start", "window_end").agg(
            F.sum("lines").alias("lines"), F.sum("total").alias("total")
        ), f"{state}/windows", batch_id)
        write_batch(files, f"{state}/deliveries", batch_id)

    _run(_source(spark, landing, TRAFFIC_SCHEMA, max_files), handle, checkpoint)


def traffic_windows_table(spark: SparkSession, state: str) -> DataFrame:
    """All windows kept by :func:`run_traffic_window_totals_stream`."""
    return read_latest(spark, f"{state}/windows", WINDOWS_SCHEMA)


# ---- per-brand repair ranking by file contribution -----------------------------------


def run_repair_ranking_stream(spark: SparkSession, landing: str, state: str, checkpoint: str,
                              max_files: int = 4) -> None:
    """Keep per-brand repair sums and counts current as service export files land.

    A delivery of an export file begins with the file's first line, at byte
    offset 0, and replaces all earlier ones, whether they came in the same
    micro-batch or before it.  Landed files with later lines alone go on with the
    delivery in their own folder or, without one there, with the last to begin before them.
    So a large export may land in parts, over several micro-batches.

    Micro-batch ``N`` logs what landed (``{state}/deliveries``) with its sums
    per brand (``{state}/contributions``), then upserts ``{state}/brands``:

        brands(N) = brands(N-1) + what the arriving files count now - what they counted before

    Sums are only read from batches that had some of the arriving files.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file", "byte_offset", "value", "_metadata.file_path", "_metadata.file_modification_time").distinct()
        landed = lines.groupBy("file", F.col("file_path").alias("part")).agg(
            F.min(F.col("byte_offset")).alias("_first"), F.max("file_modification_time").alias("modified"))
        write_batch(landed.select("file", "part", (F.col("_first") == 0).alias("begins"), "modified", F.lit(batch_id).alias("batch")),
                    f"{state}/deliveries", batch_id)
        used = service_plan.parse_orders(lines).where("reason is null")
        write_batch(used.groupBy("file", F.col("file_path").alias("part"), "brand").agg(F.count(F.lit(1)).alias("repairs"), F.sum("used_days").cast("bigint").alias("days")),
                    f"{state}/contributions", batch_id)

        now = read_batch(spark, f"{state}/deliveries", DELIVERIES_SCHEMA, batch_id)
        again = _batches_with_files(spark, state, now, batch_id)
        parts = now
        if again:
            before = spark.read.schema(DELIVERIES_SCHEMA).parquet(*[f"{state}/deliveries/batch={b}" for b in again])
            parts = before.join(now.select("file").distinct(), "file").unionByName(now)
        sums = spark.read.schema(CONTRIB_SCHEMA).parquet(*[f"{state}/contributions/batch={b}" for b in [*again, batch_id]])
        signed = _counted_parts(parts).withColumn("sign", F.lit(1)).unionByName(
            _counted_parts(parts.where(F.col("batch") < batch_id)).withColumn("sign", F.lit(-1)))
        changes = sums.join(signed, ["file", "part"]).select(
            "brand", (F.col("repairs") * F.col("sign")).alias("repairs"), (F.col("days") * F.col("sign")).alias("days"))
        brands = read_latest(spark, f"{state}/brands", BRANDS_SCHEMA, before=batch_id)
        write_version(merge_totals([brands, changes], "brand", "repairs", "days").where("repairs != 0"), f"{state}/brands", batch_id)

    _run(_source(spark, landing, SERVICE_SCHEMA, max_files).select("*", "_metadata"), handle, checkpoint)


def _counted_parts(parts: DataFrame) -> DataFrame:
    """``file, part`` of the landed files ``parts`` that belong to the last delivery of their export file."""
    order = F.struct("batch", "modified", "part")
    folder = F.regexp_extract("part", "^(.*)/", 1)
    last = F.max(F.when(F.col("begins"), F.struct(order.alias("order"), folder.alias("folder")))).over(Window.partitionBy("file"))
    goes_on = ~F.col("begins") & ((folder == F.col("last.folder")) | (order > F.col("last.order")))
    return parts.withColumn("last", last).where(F.col("last").isNull() | (order == F.col("last.order")) | goes_on).select("file", "part")


def repair_ranking_table(spark: SparkSession, state: str) -> DataFrame:
    """``brand, repairs, avg_days`` from the sums kept by :func:`run_repair_ranking_stream`."""
    brands = read_latest(spark, f"{state}/brands", BRANDS_SCHEMA)
    return brands.select(
        "brand", "repairs", int_div(F.col("days"), F.col("repairs")).alias("avg_days")
    )
