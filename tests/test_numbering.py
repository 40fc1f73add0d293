import random

from conftest import line_table

from recordflow.operators.ordering import carry_forward
from recordflow.sources.lines import number_lines


def test_numbering_across_many_chunks(spark):
    random.seed(3)
    rows = []
    for f in ("a", "b"):
        off = 0
        for i in range(500):
            rows.append((f, off, f"{f}{i}"))
            off += random.randint(0, 40) + 1
    random.shuffle(rows)
    # rows stored twice collapse to one numbered line
    rows += rows[:25]
    df = line_table(spark, rows)
    got = number_lines(df, chunk_bytes=97).collect()
    assert len(got) == 1000
    for r in got:
        assert r.value == f"{r.file}{r.line_no}"


def test_carry_forward_across_chunks(spark):
    rows = [("f", i * 10, None if i % 3 else i) for i in range(1, 60)]
    rows += [("g", 5, None), ("g", 15, 7), ("g", 25, None)]
    df = spark.createDataFrame(rows, "file string, byte_offset bigint, v int")
    got = {(r.file, r.byte_offset): r.filled
           for r in carry_forward(df, "v", "filled", chunk_bytes=35).collect()}
    last = 0
    for i in range(1, 60):
        if i % 3 == 0:
            last = i
        assert got[("f", i * 10)] == last
    assert [got[("g", o)] for o in (5, 15, 25)] == [0, 7, 7]
