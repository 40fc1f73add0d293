import datetime as dt
import glob
import os

from conftest import line_table

from recordflow.plans import traffic

T = dt.datetime(2026, 3, 2, 1, 0, 0)


def _log(spark):
    rows = [
        ("flow/dt=2026-03-01/g-0.log", 0, "1\t13400000001\thost-a\t10\t20\t200", T),
        ("flow/dt=2026-03-01/g-0.log", 30, "2\t13400000001\t\t\t1\t2\t200", T),
        ("flow/dt=2026-03-01/g-0.log", 60, "3\t13500000002\thost-b\tvideo\t100\t200\t200\t", T),
        ("flow/dt=2026-03-01/g-0.log", 90, "4\t13800000003\thost-c\t5\t0\t200", T),
        ("flow/dt=2026-03-01/g-0.log", 120, "5\t5550100\thost-d\t7\t8\t404", T),
        # odd rows: stored twice, repeated text at a later offset, two fields, bad amounts
        ("flow/dt=2026-03-01/g-0.log", 90, "4\t13800000003\thost-c\t5\t0\t200", T),
        ("flow/dt=2026-03-01/g-0.log", 150, "4\t13800000003\thost-c\t5\t0\t200", T),
        ("flow/dt=2026-03-01/g-0.log", 180, "6\t13600000009", T),
        ("flow/dt=2026-03-01/g-0.log", 200, "7\t13600000009\th\t12a\t1\t200", T),
        ("flow/dt=2026-03-01/g-0.log", 230, "8\t13600000009\th\t1\t \t200", T),
        ("flow/dt=2026-03-01/g-0.log", 260, "9\t13600000009\th\t１\t+2\t200", T),
        ("flow/dt=2026-03-01/g-0.log", 290, "", T),
        ("flow/dt=2026-03-01/g-0.log", 300, "10\t13\th\t2147483647\t2147483647\t200", T),
    ]
    return line_table(spark, rows, with_received=True)


def test_totals_fixture(spark):
    got = dict(traffic.phone_totals(_log(spark)).collect())
    assert got == {"13400000001": 33, "13500000002": 300, "13800000003": 10,
                   "5550100": 15, "13600000009": 3, "13": 4294967294}


def test_malformed_reasons(spark):
    got = {(r.byte_offset, r.reason) for r in traffic.malformed_lines(_log(spark)).collect()}
    assert got == {(180, "too_few_fields"), (200, "bad_amount"), (230, "bad_amount"),
                   (290, "too_few_fields")}


def test_file_quality_counts(spark):
    r = traffic.file_quality(_log(spark)).first()
    assert (r.rows, r.lines, r.valid_lines, r.too_few_fields, r.bad_amount, r.copies,
            r.repeated_text) == (13, 12, 8, 2, 2, 1, 1)


def test_prefix_routing_equals_totals(spark):
    routed = traffic.prefix_totals(_log(spark)).collect()
    assert {r.phone: r.bucket for r in routed} == {
        "13400000001": 0, "13500000002": 1, "13800000003": 3, "5550100": 4,
        "13600000009": 2, "13": 4}
    assert {(r.phone, r.total) for r in routed} == set(traffic.phone_totals(_log(spark)).collect())


def test_distinct_records_count_repeated_text_once(spark):
    got = {r.phone: (r.total, r.records) for r in traffic.distinct_record_totals(_log(spark)).collect()}
    assert got["13800000003"] == (5, 1)


def test_top_with_ties(spark):
    totals = spark.createDataFrame(
        [("a", 10), ("b", 9), ("c", 9), ("d", 8), ("e", 1)], "phone string, total bigint")
    from recordflow.operators.ordering import top_with_ties

    got = sorted((r.rank, r.phone) for r in top_with_ties(totals, "total", 2).collect())
    assert got == [(1, "a"), (2, "b"), (2, "c")]


def test_bucket_job_writes_sorted_folders_and_drops_stale(spark, scratch):
    src = os.path.join(scratch, "log")
    _log(spark).write.parquet(src)
    out = os.path.join(scratch, "out")
    os.makedirs(os.path.join(out, "bucket=9"))
    rejects = os.path.join(scratch, "rejects")
    traffic.run_traffic_by_prefix(spark, src, out, rejects)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "bucket=*")))
    assert folders == ["bucket=0", "bucket=1", "bucket=2", "bucket=3", "bucket=4"]
    four = b"".join(open(p, "rb").read()
                    for p in sorted(glob.glob(os.path.join(out, "bucket=4", "part-*"))))
    assert four.decode().split("\n")[:-1] == ["13\t4294967294", "5550100\t15"]
    assert spark.read.parquet(rejects).count() == 4


def test_totals_job_sorted_by_phone_bytes(spark, scratch):
    src = os.path.join(scratch, "log")
    _log(spark).write.parquet(src)
    out = os.path.join(scratch, "out")
    traffic.run_traffic_totals(spark, src, out)
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    phones = [ln.split(b"\t")[0] for ln in text.split(b"\n")[:-1]]
    assert phones == sorted(phones) and len(phones) == 6


def test_day_hour_late_and_status(spark):
    rows = [
        ("flow/dt=2026-03-02/g.log", 0, "1772409600000\tp1\td\t1\t2\t200", T),  # 2026-03-02 00:00
        ("flow/dt=2026-03-02/g.log", 40, "1772409599999\tp1\td\t1\t2\t404", T),  # 1 ms before
        ("flow/dt=2026-03-02/g.log", 80, "1772323200000\tp2\td\t1\t2\t200", T),  # a day before
        ("flow/dt=2026-03-02/g.log", 120, "x1\tp2\td\t1\t2\t200", T),
    ]
    df = line_table(spark, rows, with_received=True)
    days = {(r.phone, str(r.day)): (r.lines, r.total) for r in traffic.daily_totals(df).collect()}
    assert days == {("p1", "2026-03-02"): (1, 3), ("p1", "2026-03-01"): (1, 3),
                    ("p2", "2026-03-01"): (1, 3)}
    late = traffic.late_records(df).collect()
    assert [(str(r.day), r.lines, r.late_lines, r.max_late_seconds) for r in late] == [
        ("2026-03-02", 3, 2, 86400)]
    status = {r.status: r.lines for r in traffic.status_counts(df).collect()}
    assert status == {"200": 3, "404": 1}
    hours = {r.hour: r.lines for r in traffic.hourly_volume(df).collect()}
    assert hours[dt.datetime(2026, 3, 1, 23)] == 1


def test_heavy_hitters_and_quantiles_against_exact(spark, tables_dir):
    log = spark.read.parquet(f"{tables_dir}/traffic_log.parquet")
    lines = traffic.valid_lines(log, "phone", "total").toPandas()
    share = lines.groupby("phone").size() / len(lines)
    got = {r.phone: r.share_est for r in traffic.heavy_hitters(log).collect()}
    assert set(got) == set(share[share >= 0.01].index)
    for p, s in got.items():
        assert abs(s - share[p]) <= 0.1 * share[p]
    lines["bucket"] = [traffic_bucket(p) for p in lines.phone]
    for r in traffic.total_quantiles(log).collect():
        vals = sorted(lines[lines.bucket == r.bucket].total)
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= max(1, 0.01 * n) for k in ranks)


def traffic_bucket(phone):
    return {"134": 0, "135": 1, "136": 2, "138": 3}.get(phone[:3], 4)


def test_device_groups_match_union_find(spark):
    rows = [
        ("f", 0, "1\tA\tdev1\tx\t1\t1\t200", T),
        ("f", 10, "1\tB\tdev1\tx\t1\t1\t200", T),
        ("f", 20, "1\tB\tdev2\tx\t1\t1\t200", T),
        ("f", 30, "1\tC\tdev2\tx\t1\t1\t200", T),
        ("f", 40, "1\tD\tdev3\tx\t1\t1\t200", T),
        ("f", 50, "1\tdev3\tD\tx\t1\t1\t200", T),  # equal texts are different nodes
        ("f", 60, "7\t8\t200", T),  # valid with three fields: no device
    ]
    got = {r.phone: (r.group_phone, r.group_size)
           for r in traffic.device_groups(line_table(spark, rows, with_received=True)).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1),
                   "dev3": ("dev3", 1)}
