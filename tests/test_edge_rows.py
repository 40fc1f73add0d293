"""Jobs on rows at the edge of what they accept: extreme record times, damaged UTF-8, hub devices."""

from __future__ import annotations

from collections import Counter

from conftest import byte_lines, line_table

from recordflow.operators.graph import connected_components
from recordflow.plans import files, postings, service, traffic, words


def test_times_beyond_timestamps_are_left_out(spark):
    times = [1772359200000, -9223372036854775808, -9223372036854775000, 9223372036854775807]
    log = line_table(spark, [("flow/dt=2026-03-01/a.log", n * 50, f"{ms}\t13400000001\td\t1\t2\t200", None)
                             for n, ms in enumerate(times)], with_received=True)
    for job in (traffic.daily_totals, traffic.prefix_daily, traffic.distinct_phones_per_day):
        rows = job(log).collect()
        assert len(rows) == 1 and rows[0].day is not None
    assert [r.lines for r in traffic.late_records(log).collect()] == [1]


def test_damaged_utf8_gives_one_mark_per_maximal_part(spark):
    tree = spark.createDataFrame([("files/h/a", bytearray(b"a\xed\xa0\x80b\xe2\x82"), 7)], "path string, content binary, length bigint")
    assert files.whole_texts(tree).first().text == "a���b�"


def test_a_hub_and_a_long_path_are_one_component_each(spark):
    edges = [(0, n) for n in range(1, 500)] + [(n, n + 1) for n in range(1000, 1300)] + [(7000, 7000), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert found == {n: 0 for n in range(500)} | {n: 1000 for n in range(1000, 1301)} | {7000: 7000}


def test_custom_routes_change_only_the_bucket(spark, tables_dir):
    rows = traffic.traffic_by_custom_routes(spark, tables_dir).collect()
    assert Counter((r.phone, r.total) for r in rows) == Counter(map(tuple, traffic.traffic_totals(spark, tables_dir).collect()))
    assert all(r.bucket == {"133": 0, "166": 1, "188": 2, "144": 3}.get(r.phone[:3], 4) for r in rows)


def test_three_lines_make_a_record(spark):
    lines = byte_lines(spark, [("a", n * 2, bytearray(b"%d" % n)) for n in range(7)] + [("b", 0, bytearray(b"x"))])
    rows = sorted(map(tuple, postings.joined_lines(lines, 3).collect()))
    assert rows == [("a", 0, "012", True), ("a", 1, "345", True), ("a", 2, "6", False), ("b", 0, "x", False)]


def test_sharded_report_reads_back_as_the_ranking(spark, tables_dir):
    rows = sorted(service.days_to_repair_sharded_report(spark, tables_dir).collect(), key=lambda r: r.position)
    want = sorted(service.days_to_repair(spark, tables_dir).collect(), key=lambda r: r.position)
    assert [(r.brand, r.avg_days) for r in rows] == [(r.brand, r.avg_days) for r in want]
    assert [r.position for r in rows] == list(range(len(rows)))
    assert [r.file for r in rows] == sorted(r.file for r in rows) and len({r.file for r in rows}) > 1


def test_frequent_words_are_within_a_hundredth(spark, tables_dir):
    exact = {r.word: r.n for r in words.word_count(spark, tables_dir).collect()}
    cut = sorted(exact.values())[-20]
    found = {r.word: r.n_est for r in words.word_top(spark, tables_dir).collect()}
    assert len(found) == 20 and all(abs(n - exact[w]) <= 0.01 * exact[w] and exact[w] >= 0.99 * cut for w, n in found.items())
    assert all(w in found for w, n in exact.items() if n > 1.01 * cut)
