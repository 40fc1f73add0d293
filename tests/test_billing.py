"""Charges by tariff, on records and prices made up for the test."""

import datetime as dt
from decimal import Decimal

from conftest import line_table

from recordflow.cli import main
from recordflow.plans.billing import charges

DAY = 86_400_000
MARCH = 1_772_323_200_000  # the first of March 2026, UTC
TARIFFS = "tariff_id bigint, prefix string, valid_from date, price_per_mb decimal(9,4)"


def _record(day, phone, amount):
    return f"{MARCH + day * DAY}\t{phone}\td\t{amount}\t0\t200"


def _tariffs(spark, rows):
    return spark.createDataFrame([(n, p, dt.date(2026, 3, 1 + day), Decimal(price)) for n, p, day, price in rows], TARIFFS)


def _owed(spark, records, tariffs):
    lines = line_table(spark, [("a.log", n, _record(*r)) for n, r in enumerate(records)])
    rows = charges(lines, _tariffs(spark, tariffs)).orderBy("phone", "month").collect()
    return [(r.phone, r.month.month, r.total, r.unrated, r.charge) for r in rows]


def test_longest_then_latest_then_greatest_id(spark):
    tariffs = [(1, "13", 0, "1"), (2, "138", 2, "2"), (3, "138", 4, "4"), (9, "138", 4, "8"), (5, "138", 4, "5"), (6, "13", 5, "100")]
    records = [(day, "1380", 1_000_000) for day in (-1, 0, 2, 4, 6)]
    assert _owed(spark, records, tariffs) == [
        ("1380", 2, 1_000_000, 1_000_000, Decimal(0)), ("1380", 3, 4_000_000, 0, Decimal(1 + 2 + 8 + 8))]


def test_rounds_once_and_away_from_zero(spark):
    tariffs = [(1, "1", 0, "0.0050"), (2, "2", 0, "0.0049")]
    records = [(0, "1", 1_000_000), (0, "11", -1_000_000), (0, "2", 1_000_000), (1, "21", 500_000), (2, "21", 600_000)]
    assert [(p, str(c)) for p, _, _, _, c in _owed(spark, records, tariffs)] == [("1", "0.01"), ("11", "-0.01"), ("2", "0.00"), ("21", "0.01")]


def test_no_tariffs(spark):
    assert _owed(spark, [(0, "13", 5), (0, "", 7)], []) == [("13", 3, 5, 5, Decimal(0)), ("d", 3, 7, 7, Decimal(0))]


def _most_rows(plan):
    """The most rows that one step of a plan gave when it ran."""
    metrics, steps = plan.metrics(), plan.children()
    own = metrics.apply("numOutputRows").value() if metrics.contains("numOutputRows") else 0
    return max([own, *(_most_rows(steps.apply(n)) for n in range(steps.size()))])


def test_rows_do_not_multiply_with_the_tariffs_of_a_prefix(spark):
    days, phones = range(25), ["1380", "1381", "1382"]
    tariffs = _tariffs(spark, [(day, prefix, day, str(day)) for day in days for prefix in ("13", "138")])
    lines = line_table(spark, [(phone, day, _record(day, phone, 1_000_000)) for phone in phones for day in days])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan that ran is then the one that is asked for
    try:
        owed = charges(lines, tariffs)
        assert {(r.phone, r.charge) for r in owed.collect()} == {(phone, Decimal(sum(days))) for phone in phones}
        assert _most_rows(owed._jdf.queryExecution().executedPlan()) <= len(days) * len(phones) + tariffs.count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_shorter_prefix_until_the_longer_one_begins(spark):
    tariffs = [(1, "", 0, "1"), (2, "1380", 3, "5"), (3, "13801", 0, "9"), (4, "13", 1, "2"), (5, "13", 4, "3")]
    records = [(day, "1380", 1_000_000) for day in range(5)] + [(4, "2", 1_000_000)]
    assert _owed(spark, records, tariffs) == [("1380", 3, 5_000_000, 0, Decimal(1 + 2 + 2 + 5 + 5)), ("2", 3, 1_000_000, 0, Decimal(1))]


def test_job_sets_unused_lines_aside(spark, scratch):
    texts = [_record(0, "13", 2_000_000), "x\t13\td\t1\t1\t200", "short", _record(0, "13", "1a")]
    line_table(spark, [("a.log", n, text) for n, text in enumerate(texts)]).write.parquet(f"{scratch}/in")
    _tariffs(spark, [(1, "13", 0, "0.5")]).write.parquet(f"{scratch}/tariffs")
    main(["traffic_charges", f"{scratch}/in", f"{scratch}/out", "--tariffs", f"{scratch}/tariffs"])
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["13\t2026-03-01\t2000000\t0\t1.00"]
    unused = spark.read.parquet(f"{scratch}/out/_rejects").collect()
    assert {(r.byte_offset, r.reason) for r in unused} == {(1, "bad_time"), (2, "too_few_fields"), (3, "bad_amount")}
