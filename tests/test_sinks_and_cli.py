import glob
import os

from conftest import line_table
from pyspark.sql import functions as F

from recordflow import cli
from recordflow.sinks.text import key_value_line, write_buckets, write_named_report


def _read_parts(folder):
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_buckets_stay_sorted_across_part_files(spark, scratch):
    rows = [(f"{b}{i:04d}", i) for b in ("134", "135", "999") for i in range(300, 0, -1)]
    df = spark.createDataFrame(rows, "phone string, total bigint").withColumn(
        "bucket", F.when(F.col("phone").startswith("999"), 4).otherwise(0))
    out = os.path.join(scratch, "b")
    write_buckets(df, key_value_line("phone", "total"), out, "bucket", "phone", partitions=6)
    for bucket in ("bucket=0", "bucket=4"):
        folder = os.path.join(out, bucket)
        assert len(glob.glob(os.path.join(folder, "part-*"))) > 1
        keys = [ln.split(b"\t")[0] for ln in _read_parts(folder).split(b"\n")[:-1]]
        assert keys == sorted(keys)
    assert len(keys) == 300


def test_named_report_shards_in_order(spark, scratch):
    df = spark.createDataFrame([(f"b{i:03d}", i) for i in range(100)], "brand string, n int")
    out = os.path.join(scratch, "r")
    names = write_named_report(df, F.concat_ws(" ", "brand", F.col("n").cast("string")), out, "n",
                               shards=3)
    assert names == ["myout_00000", "myout_00001", "myout_00002"]
    text = b"".join(open(os.path.join(out, n), "rb").read() for n in names).decode()
    assert text.split("\n")[:-1] == [f"b{i:03d} {i}" for i in range(100)]


def test_command_line_word_count(spark, scratch):
    src = os.path.join(scratch, "prose")
    line_table(spark, [("t.txt", 0, "b a, a"), ("t.txt", 7, "")]).write.parquet(src)
    out = os.path.join(scratch, "out")
    cli.main(["word_count", src, out, "--drop-empty"])
    assert _read_parts(out).decode() == "a\t2\nb\t1\n"


def test_command_line_routes_and_record_length(spark, scratch):
    src, out = f"{scratch}/log", f"{scratch}/out"
    line_table(spark, [("a", 0, "1\t134\td\t1\t2\t200"), ("a", 20, "1\t139\td\t1\t2\t200"), ("a", 40, "1\t2\td\t1\t2\t200")]).write.parquet(src)
    cli.main(["traffic_by_prefix", src, out, "--route", "13=5", "--route", "134=6", "--default", "7"])
    assert sorted(n for n in os.listdir(out) if n.startswith("bucket")) == ["bucket=5", "bucket=6", "bucket=7"]
    cli.main(["paired_records", src, f"{out}2", "--lines", "3"])
    assert len(_read_parts(f"{out}2").splitlines()) == 1
