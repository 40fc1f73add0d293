import datetime as dt
import os
import time

from conftest import line_table

from recordflow.plans import service, traffic, words
from recordflow.streaming import jobs
from recordflow.streaming.merge import merge_day, merge_days, running_totals

T = dt.datetime(2026, 3, 2)


def _traffic_files(spark):
    rows = []
    for day in (1, 2, 3):
        f = f"flow/dt=2026-03-0{day}/g-{day}.log"
        for i in range(4):
            rows.append((f, i * 40, f"{1772323200000 + i}\t13{day}0000000{i % 2}\td\t{i}\t{day}\t200", T))
        rows.append((f, 200, "bad\tline", T))
        rows.append((f, 40, f"{1772323200000 + 1}\t13{day}00000001\td\t1\t{day}\t200", T))
    return line_table(spark, rows, with_received=True)


def _land(df, landing, wave):
    df.repartition("file").write.mode("overwrite").parquet(f"{landing}/wave{wave}")


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_traffic_totals_stream_survives_restart(spark, scratch):
    log = _traffic_files(spark)
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    _land(log.where("file like '%dt=2026-03-01%'"), landing, 0)
    jobs.run_traffic_totals_stream(spark, f"{landing}/*", state, ckpt, max_files=1, compact_every=2)
    _land(log.where("file not like '%dt=2026-03-01%'"), landing, 1)
    jobs.run_traffic_totals_stream(spark, f"{landing}/*", state, ckpt, max_files=1, compact_every=2)
    # a restart with nothing new changes nothing
    jobs.run_traffic_totals_stream(spark, f"{landing}/*", state, ckpt, max_files=1, compact_every=2)
    # three batches: one compaction after the second, one partial after it
    assert os.path.isdir(os.path.join(state, "totals", "compacted", "version=1"))
    assert _same(jobs.traffic_totals_table(spark, state), traffic.phone_totals(log))
    assert jobs.read_batches(spark, f"{state}/quarantine", jobs.QUARANTINE_SCHEMA).count() == 3


def test_ingest_stream_quarantines_and_dedups(spark, scratch):
    log = _traffic_files(spark)
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    _land(log, landing, 0)
    jobs.run_traffic_ingest_stream(spark, f"{landing}/*", state, ckpt, max_files=2)
    # one file delivered again later, in a batch of its own
    _land(log.where("file like '%dt=2026-03-02%'"), landing, 1)
    jobs.run_traffic_ingest_stream(spark, f"{landing}/*", state, ckpt, max_files=2)
    stored = jobs.ingested_lines(spark, state)
    assert stored.count() == 12
    assert stored.select("file", "byte_offset").distinct().count() == 12
    assert jobs.quarantined_lines(spark, state).count() == 3


def test_word_count_stream_equals_batch(spark, scratch):
    rows = [(f"t/{i}.txt", o, v) for i in range(3) for o, v in enumerate(["a b", "", "b. c:"])]
    prose = line_table(spark, rows)
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    _land(prose.where("file = 't/0.txt'"), landing, 0)
    jobs.run_word_count_stream(spark, f"{landing}/*", state, ckpt, max_files=1)
    _land(prose.where("file <> 't/0.txt'"), landing, 1)
    jobs.run_word_count_stream(spark, f"{landing}/*", state, ckpt, max_files=1)
    assert _same(jobs.word_counts_table(spark, state), words.word_counts(prose))


def test_repair_ranking_stream_redelivery_is_idempotent(spark, scratch):
    header = ",".join(f"h{i}" for i in range(27))

    def order(a, b, brand):
        f = ["S", "C", "R", "A", "K", a, b, "", "T", "W", "M", "N", "Y", brand] + [""] * 12 + ["维修"]
        return ",".join(f)

    rows = [("s/1.csv", 0, header), ("s/1.csv", 10, order("15/1/1", "15/1/3", "A")),
            ("s/2.csv", 0, header), ("s/2.csv", 10, order("15/1/1", "15/1/9", "A")),
            ("s/2.csv", 20, order("15/1/1", "15/1/2", "B"))]
    svc = line_table(spark, rows)
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    _land(svc, landing, 0)
    jobs.run_repair_ranking_stream(spark, f"{landing}/*", state, ckpt)
    _land(svc.where("file = 's/2.csv'"), landing, 1)  # the second file is delivered again
    jobs.run_repair_ranking_stream(spark, f"{landing}/*", state, ckpt)
    got = {r.brand: (r.repairs, r.avg_days) for r in jobs.repair_ranking_table(spark, state).collect()}
    want = {r.brand: (r.repairs, r.avg_days) for r in service.brand_ranking(svc).collect()}
    assert got == want == {"A": (2, 5), "B": (1, 1)}


def test_merge_days_in_any_order_and_again(spark, scratch):
    log = _traffic_files(spark)
    store = os.path.join(scratch, "store")
    merge_day(log, "2026-03-03", store)
    # leftovers of an interrupted merge: a partial whose running version never committed
    spark.createDataFrame([("2026-03-03", 1, "13100000000", 999, 1)], "day string, version int, phone string, total bigint, lines bigint") \
        .write.parquet(os.path.join(store, "partials", "version=1"))
    for day in ("2026-03-01", "2026-03-02", "2026-03-01", "2026-03-03"):
        merge_day(log, day, store)
    assert _same(running_totals(spark, store), traffic.phone_totals(log))


def test_merge_all_days_at_once(spark, scratch):
    log = _traffic_files(spark)
    undated = line_table(spark, [("flow/x.log", 0, "1\t13400000001\td\t1\t2\t200", None)], True)
    store = os.path.join(scratch, "store")
    merge_day(log, "2026-03-02", store)
    for _ in range(2):
        merge_days(log.unionByName(undated), store)
        assert _same(running_totals(spark, store), traffic.phone_totals(log.unionByName(undated)))
    for _ in range(2):  # a day of which nothing is left
        merge_day(log.where("file not like '%2026-03-02%'"), "2026-03-02", store)
        assert _same(running_totals(spark, store), traffic.phone_totals(log.where("file not like '%2026-03-02%'").unionByName(undated)))


def _orders(spark, brands, first=0):
    """An export file with a header at offset 0 and an order of one day for each brand."""
    values = ["header"] + [",".join(["S"] * 5 + ["15/1/1", "15/1/2"] + ["x"] * 6 + [b] + ["x"] * 12 + ["维修"]) for b in brands]
    return line_table(spark, [("s/1.csv", n * 10, v) for n, v in enumerate(values) if n >= first])


def test_repair_ranking_stream_takes_the_last_copy_and_joins_parts(spark, scratch):
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))

    def run():
        jobs.run_repair_ranking_stream(spark, f"{landing}/*", state, ckpt)
        return {r.brand: r.repairs for r in jobs.repair_ranking_table(spark, state).collect()}

    _land(_orders(spark, "AAB").coalesce(1), landing, 0)
    time.sleep(0.1)
    _land(_orders(spark, "AC").coalesce(1), landing, 1)
    assert run() == {"A": 1, "C": 1}  # a corrected copy in the same micro-batch
    _land(_orders(spark, "ACDD", first=3).coalesce(1), landing, 2)
    assert run() == {"A": 1, "C": 1, "D": 2}  # more lines of the same file
    _orders(spark, "EEEE").repartitionByRange(3, "byte_offset").write.parquet(f"{landing}/wave3")
    assert run() == {"E": 4}  # a new copy in several parts
    _land(_orders(spark, "").coalesce(1), landing, 4)
    assert run() == {}


def test_windows_drop_records_behind_the_watermark(spark, scratch):
    base = 1772359200000  # 2026-03-01 10:00 UTC
    hour = 3_600_000

    def line(ms, phone="13400000001"):
        return f"{ms}\t{phone}\td\t1\t2\t200"

    first = [("flow/a.log", i * 50, line(base + i * hour), T) for i in range(3)]  # 10:00..12:00
    first.append(("flow/a.log", 150, line(base + 2 * hour + 1800_000), T))  # 12:30
    second = [("flow/b.log", 0, line(base - 2 * hour), T),  # 08:00, behind the watermark
              ("flow/b.log", 50, line(base + 5 * hour, "5550100"), T)]  # 15:00
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    _land(line_table(spark, first, with_received=True), landing, 0)
    jobs.run_traffic_windows_stream(spark, f"{landing}/*", out, ckpt, lateness="2 hours", max_files=1)
    _land(line_table(spark, second, with_received=True), landing, 1)
    jobs.run_traffic_windows_stream(spark, f"{landing}/*", out, ckpt, lateness="2 hours", max_files=1)
    rows = spark.read.schema(
        "bucket int, window_start timestamp, window_end timestamp, lines bigint, total bigint"
    ).parquet(out).collect()
    got = sorted((r.window_start.hour, r.bucket, r.lines, r.total) for r in rows)
    assert got == [(10, 0, 1, 3), (11, 0, 1, 3), (12, 0, 2, 6)]


def test_window_totals_hold_open_windows_and_outlast_a_wrong_clock(spark, scratch):
    base, hour = 1772359200000, 3_600_000  # 2026-03-01 10:00 UTC

    def line(ms):
        return f"{ms}\t13400000001\td\t1\t2\t200"

    first = [("flow/a.log", 0, line(base), T), ("flow/a.log", 50, line(base + 2 * hour), T),
             ("flow/a.log", 100, line(base + 9000 * hour), T)]  # a year ahead of its arrival
    second = [("flow/b.log", 0, line(base + hour), T), ("flow/b.log", 50, line(base + 2 * hour), T),
              ("flow/b.log", 100, line(base - hour), T)]  # 09:00 is too late, as 12:00 was seen
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    for wave, rows in enumerate((first, second, first)):  # the first file lands again at last
        _land(line_table(spark, rows, with_received=True), landing, wave)
        jobs.run_traffic_window_totals_stream(spark, f"{landing}/*", state, ckpt, lateness="2 hours")
    got = sorted((int(r.window_start.timestamp() * 1000 - base) // hour, r.lines, r.total)
                 for r in jobs.traffic_windows_table(spark, state).collect())
    assert got == [(0, 1, 3), (1, 1, 3), (2, 2, 6), (9000, 1, 3)]
