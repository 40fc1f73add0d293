import os

from conftest import line_table

from recordflow.plans import service
from recordflow.sinks.text import formatted_line, write_named_report

HEADER = ",".join(f"h{i}" for i in range(27))


def _order(installed, appointment, brand, kind, region="华东"):
    f = ["S1", "C1", region, "addr", "冰箱", installed, appointment, "", "T1", "电话", "M", "SN",
         "是", brand, "", "", "", "1", "100", "", "", "", "", "", "", "完成", kind]
    return ",".join(f)


FIXTURE = [
    ("15/01/01", "15/01/11", "A", "维修"),
    ("2015/1/1", "2015/1/16 9:30", "A", "上门维修"),
    ("99/12/31", "00/01/05", "B", "维修"),
    ("15/02/18", "15/02/30", "C", "维修"),
    ("15/01/04", "15/01/01", "D", "维修"),
    ("15/01/05", "15/01/01", "D", "维修"),
    ("15/01/01", "15/06/01", "A", "安装"),
    ("-", "15/06/01", "B", "维修"),
]


def _orders(spark, extra=()):
    rows = [("svc/a.csv", 0, HEADER)]
    rows += [("svc/a.csv", 100 * (i + 1), _order(*r)) for i, r in enumerate(FIXTURE)]
    rows += list(extra)
    return line_table(spark, rows)


def test_ranking_default(spark):
    got = [(r.brand, r.avg_days, r.repairs, r.position)
           for r in service.brand_ranking(_orders(spark)).orderBy("position").collect()]
    assert got == [("D", -3, 2, 0), ("B", 5, 1, 1), ("A", 12, 2, 2), ("C", 12, 1, 3)]


def test_ranking_last_tie(spark):
    got = [(r.brand, r.avg_days) for r in service.last_tie_ranking(_orders(spark))
           .orderBy("position").collect()]
    assert got == [("D", -3), ("B", 5), ("C", 12)]


def _snapshots(spark, sentinel):
    rows = service.snapshots(_orders(spark), sentinel).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.as_of, r.position)):
        out.setdefault(r.as_of, []).append((r.brand, r.avg_days))
    return out


def test_snapshots_with_sentinel_b(spark):
    assert _snapshots(spark, "B") == {
        "B": [("B", 5), ("A", 12)],
        "C": [("B", 5), ("C", 12)],
        "D": [("D", -3), ("B", 5), ("C", 12)],
    }


def test_snapshots_stop_when_sentinel_is_evicted(spark):
    assert _snapshots(spark, "A") == {"A": [("A", 12)], "B": [("B", 5), ("A", 12)]}
    assert _snapshots(spark, "nobody") == {}


def test_rejects_and_used_lines_cover_all(spark):
    extra = [
        ("svc/a.csv", 900, _order("15/1/1", "15/1/1", "E", "维修")[:-3]),  # 26 fields
        ("svc/a.csv", 1000, _order("ab/1/1", "15/1/1", "E", "维修")),
        ("svc/a.csv", 1100, ""),
    ]
    df = _orders(spark, extra)
    got = {r.byte_offset: r.reason for r in service.rejects(df).collect()}
    assert got == {700: "not_repair", 800: "short_date", 900: "too_few_fields",
                   1000: "bad_date", 1100: "too_few_fields"}
    used = {r.byte_offset for r in service.repairs(df).collect()}
    assert used | set(got) == {100 * i for i in range(1, 12)}


def test_carry_uses_previous_days_of_same_file(spark):
    extra = [("svc/a.csv", 650, _order("ab/1/1", "15/1/1", "D", "维修")),
             ("svc/b.csv", 0, HEADER),
             ("svc/b.csv", 10, _order("xx", "15/1/1", "E", "修理维修"))]
    got = {r.brand: (r.repairs, r.avg_days) for r in service.carry_ranking(_orders(spark, extra))
           .collect()}
    # D gets -4 from the line before it: (-3 - 4 - 4) div 3 = -3; E has no earlier line: 0
    assert got["D"] == (3, -3)
    assert got["E"] == (1, 0)
    assert got["A"] == (2, 12)


def test_empty_brand_and_brand_with_space_are_brands(spark):
    extra = [("svc/a.csv", 950, _order("15/1/1", "15/1/3", "", "维修")),
             ("svc/a.csv", 960, _order("15/1/1", "15/1/5", "Big Co", "维修"))]
    got = {r.brand: r.avg_days for r in service.brand_ranking(_orders(spark, extra)).collect()}
    assert got[""] == 2 and got["Big Co"] == 4


def test_named_report_and_snapshot_files(spark, scratch):
    src = os.path.join(scratch, "svc")
    _orders(spark).write.parquet(src)
    out = os.path.join(scratch, "report")
    service.run_days_to_repair(spark, src, out)
    assert open(os.path.join(out, "myout_00000"), encoding="utf-8").read() == "D -3\nB 5\nA 12\nC 12\n"
    assert not [n for n in os.listdir(out) if n.startswith("part-")]
    snaps = os.path.join(scratch, "snaps")
    service.run_ranking_snapshots(spark, src, snaps, sentinel="B")
    text = "".join(open(os.path.join(snaps, n), encoding="utf-8").read()
                   for n in sorted(os.listdir(snaps)) if n.startswith("part-"))
    assert text == "B 5\nA 12\n\nB 5\nC 12\n\nD -3\nB 5\nC 12\n\n"


def test_monthly_and_quantiles(spark):
    df = _orders(spark)
    monthly = {(r.brand, str(r.month)): (r.repairs, r.avg_days)
               for r in service.monthly_trend(df).collect()}
    assert monthly[("A", "2015-01-01")] == (2, 12)
    assert monthly[("C", "2015-03-01")] == (1, 12)
    q = {r.brand: (r.p50, r.p90) for r in service.day_quantiles(df).collect()}
    assert q["D"][0] in (-4, -3) and q["B"] == (5, 5)


def test_report_reads_back_any_brand(spark, scratch):
    brands = ["a b", "x y", "x\u0085", "", " "]
    report = spark.createDataFrame([(b, n) for n, b in enumerate(brands)], "brand string, avg_days bigint")
    write_named_report(report, formatted_line("brand", "avg_days"), f"{scratch}/report", "avg_days", shards=2)
    assert [r.brand for r in service.read_report(spark, f"{scratch}/report").orderBy("position").collect()] == brands
