"""Jobs over plain text files, the lines they set aside, and positions over several ranges."""

import os

import pytest
from conftest import line_table
from pyspark.sql import functions as F

from recordflow.operators.ordering import ranked
from recordflow.plans import postings, service, traffic, words
from recordflow.streaming import jobs


def _write(scratch, name, data):
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write(data)
    return folder, os.path.join(scratch, f"{name}-out")


def _text(out, prefix="part-"):
    return "".join(open(os.path.join(out, n), encoding="utf-8").read() for n in sorted(os.listdir(out)) if n.startswith(prefix))


def test_word_count_of_text_files(spark, scratch):
    src, out = _write(scratch, "prose", b"b a\nb\n")
    words.run_word_count(spark, src, out, text=True)
    assert _text(out) == "a\t1\nb\t2\n"


def test_traffic_jobs_on_text_files_keep_malformed_lines(spark, scratch):
    src, out = _write(scratch, "log", b"1\t13\td\t2\t3\t200\n1\t13\td\t2\t3\t200\n1\t13\n")
    traffic.run_traffic_totals(spark, src, out, text=True)
    assert _text(out) == "13\t10\n"
    assert [r.value for r in spark.read.parquet(f"{out}/_rejects").collect()] == ["1\t13"]
    assert spark.read.text(out).count() == 1  # readers of the output do not see them
    traffic.run_traffic_by_prefix(spark, src, out, text=True)
    assert spark.read.parquet(f"{out}/_rejects").count() == 1


def _posting(salary, experience="3-5年"):
    return ",".join(["x"] * 13 + [salary, experience, "text"])


def test_posting_jobs_on_gbk_text_files(spark, scratch):
    rows = ["header", _posting("15k-25k"), _posting("面议"), _posting("2k-3k"), "short"]
    src, out = _write(scratch, "jobs", "\n".join(rows).encode("gbk"))
    postings.run_salary_levels(spark, src, out, text=True)
    assert _text(out) == "3-5年  15\n"
    assert spark.read.parquet(f"{out}/_rejects").count() == 3
    postings.run_salary_levels(spark, src, out, carry=True, text=True)
    # the line below the minimum took the salary before it, so it was used
    assert {r.reason for r in spark.read.parquet(f"{out}/_rejects").collect()} == {"no_leading_digit", "too_few_fields"}
    with pytest.raises(ValueError, match="too_few_fields"):
        postings.run_salary_levels(spark, src, out, on_malformed="fail", text=True)
    postings.run_paired_records(spark, src, f"{out}2", text=True)
    assert len(_text(f"{out}2").splitlines()) == 2


def test_repair_report_of_text_files_keeps_unused_lines(spark, scratch):
    order = ["x"] * 27
    order[5], order[6], order[13], order[26] = "15/1/1", "15/1/4", "A", "维修"
    src, out = _write(scratch, "orders", "\n".join(["header", ",".join(order), "short"]).encode())
    service.run_days_to_repair(spark, src, out, text=True)
    assert _text(out, "myout_") == "A 3\n"
    assert [r.reason for r in spark.read.parquet(f"{out}/_rejects").collect()] == ["too_few_fields"]


def test_positions_run_on_over_ranges(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = ranked(spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")), F.col("v").desc()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted((r.position, r.v) for r in rows) == [(n, 999 - n) for n in range(1000)]
    assert ranked(spark.range(0), "id").count() == 0


def test_stream_counts_a_line_that_lands_twice_once(spark, scratch):
    log = line_table(spark, [("a.log", 0, "1\t13\td\t1\t2\t200", None), ("a.log", 20, "1\t13\td\t4\t4\t200", None)], True)
    landing, state, checkpoint = (os.path.join(scratch, n) for n in ("landing", "state", "checkpoint"))
    for wave, rows in enumerate([log.where("byte_offset = 0"), log]):
        rows.coalesce(1).write.parquet(f"{landing}/wave{wave}")
        jobs.run_traffic_totals_stream(spark, f"{landing}/*", state, checkpoint)
    assert [tuple(r) for r in jobs.traffic_totals_table(spark, state).collect()] == [("13", 11)]
