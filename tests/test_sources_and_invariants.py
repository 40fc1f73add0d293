"""Raw-file sources, n-line records, fail-fast validation and plan-independence of results."""

import os

import pytest
from conftest import line_table

from recordflow.operators.aggregates import merge_totals
from recordflow.operators.records import extract_delimited, group_lines
from recordflow.plans import files, postings, traffic, words
from recordflow.sources.lines import number_lines, read_encoded_lines, read_text_lines


def _write_text(path, lines, encoding="utf-8"):
    with open(path, "wb") as fh:
        fh.write("".join(x + "\n" for x in lines).encode(encoding))


def test_numbered_raw_lines_across_small_splits(spark, scratch):
    for name in ("a", "b"):
        _write_text(os.path.join(scratch, f"{name}.txt"), [f"{name}{i}" for i in range(3001)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, scratch, numbered=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 6002
    for r in rows:
        assert r.value == os.path.basename(r.file)[0] + str(r.line_no)


def test_encoded_lines_decode_and_number(spark, scratch):
    path = os.path.join(scratch, "g.csv")
    _write_text(path, ["甲,乙", "", "丙"], encoding="gbk")
    rows = sorted((r.line_no, r.value) for r in read_encoded_lines(spark, path, numbered=True).collect())
    assert rows == [(0, "甲,乙"), (1, ""), (2, "丙")]


def test_whole_files_source(spark, scratch):
    _write_text(os.path.join(scratch, "x.txt"), ["a", "b"])
    _write_text(os.path.join(scratch, "_skip.txt"), ["c"])
    rows = files.read_whole_files(spark, scratch).collect()
    assert [(os.path.basename(r.file), r.content) for r in rows] == [("x.txt", "a\nb\n")]


def test_group_lines_of_three(spark):
    rows = [("f", i, f"l{i}") for i in range(8)] + [("g", 0, "x")]
    df = number_lines(spark.createDataFrame(rows, "file string, byte_offset bigint, text string"))
    got = sorted(tuple(r) for r in group_lines(df, 3, "|").collect())
    assert got == [("f", 0, "l0|l1|l2"), ("f", 1, "l3|l4|l5")]
    got = sorted(tuple(r) for r in group_lines(df, 3, "|", keep_partial=True).collect())
    assert got == [("f", 0, "l0|l1|l2"), ("f", 1, "l3|l4|l5"), ("f", 2, "l6|l7"), ("g", 0, "x")]


def test_extract_delimited_quotes_shift_fields(spark):
    df = spark.createDataFrame([('a,"b,c",d,,',)], "v string")
    r = extract_delimited(df, "v", {"second": 1, "third": 2, "tenth": 9}).first()
    assert (r.n_fields, r.second, r.third, r.tenth) == (4, '"b', 'c"', None)
    r = extract_delimited(df, "v", {"second": 1}, strip_quotes=True).first()
    assert (r.n_fields, r.second) == (4, "b")


def test_fail_fast_on_malformed_lines(spark, scratch):
    src = os.path.join(scratch, "log")
    line_table(spark, [("f", 0, "1\tp\t1\t2\t200"), ("f", 9, "x")]).write.parquet(src)
    with pytest.raises(ValueError, match="too_few_fields"):
        traffic.run_traffic_totals(spark, src, os.path.join(scratch, "out"), on_malformed="fail")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    queries = [traffic.traffic_totals, words.line_numbers, postings.paired_records,
               postings.salary_levels_carry]
    base = [_rows(q(spark, tables_dir)) for q in queries]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = [_rows(q(spark, tables_dir)) for q in queries]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == again


def test_merging_partial_totals_over_any_split_equals_totals(spark, tables_dir):
    log = spark.read.parquet(f"{tables_dir}/traffic_log.parquet")
    parts = [traffic.phone_totals(log.where(f"pmod(hash(file), 3) = {i}")) for i in range(3)]
    assert _rows(merge_totals(parts, "phone")) == _rows(traffic.phone_totals(log))


def test_routed_totals_without_bucket_equal_totals(spark, tables_dir):
    routed = traffic.traffic_by_prefix(spark, tables_dir).select("phone", "total")
    assert _rows(routed) == _rows(traffic.traffic_totals(spark, tables_dir))
