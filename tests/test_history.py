"""The posting history against plain loops over all exports, which are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from recordflow.cli import main
from recordflow.streaming.history import add_exports, posting_history, read_history

FILES = "path string, modification_time timestamp, length bigint, content binary"
SALARIES = ["8k-10k", "8K-10k", "面议", ""]


def _line(posting, salary, quoted=False):
    return ",".join([posting, "工程师", *["x"] * 11, f'"{salary}"' if quoted else salary, "1-3年", "d"])


def _content(rng, postings, day):
    """A header and lines in GBK or UTF-8 with any ends, some of them cut short."""
    lines = ["编号,职位", *(_line(p, s, rng.random() < 0.3) for p, s in postings), "0099,cut,short"]
    end = rng.choice(["\n", "\r\n"])
    return (end.join(lines) + rng.choice(["", end])).encode("utf-8" if day > 6 else "gbk")


def _file(board, day, content, changed=0):
    return (f"exports/{board}/dt=2026-03-{day:02}.csv", dt.datetime(2026, 4, 1, changed), len(content), content)


@pytest.fixture(scope="module")
def exports():
    """``(board, day) -> posting -> salary`` and the files that say so."""
    rng, listed, files = random.Random(4), {}, {}
    for board in ("a", "b"):
        for day in rng.sample(range(1, 13), 10):
            postings = [(f"{n:04}", rng.choice(SALARIES[:2] if n % 2 else SALARIES)) for n in range(12) if rng.random() < 0.8]
            postings += postings[:2] + [("0003", "8k-10k")]  # the last line of a posting counts
            listed[board, day] = dict(postings)
            files[board, day] = _file(board, day, _content(rng, postings, day))
    listed["c", 5], files["c", 5] = {}, _file("c", 5, "编号".encode())  # only a header
    return listed, files


def _history(listed):
    days, runs = defaultdict(list), {}
    for board, day in sorted(listed):
        days[board].append(day)
    for board, own in days.items():
        for n, day in enumerate(own):
            for posting, salary in listed[board, day].items():
                before = n and listed[board, own[n - 1]].get(posting) == salary
                first = runs[board, posting, own[n - 1]][1] if before else day
                if before:
                    del runs[board, posting, own[n - 1]]
                runs[board, posting, day] = (salary, first)
    return sorted((b, p, s, dt.date(2026, 3, first), dt.date(2026, 3, last), last == days[b][-1]) for (b, p, last), (s, first) in runs.items())


def _read(spark, store):
    return sorted(map(tuple, read_history(spark, store).collect()))


def test_any_order_of_delivery_gives_the_same_history(spark, exports, scratch):
    listed, files = exports
    want = _history(listed)
    add_exports(spark.createDataFrame([*files.values(), _file("a", 31, b"")], FILES), f"{scratch}/once")
    assert _read(spark, f"{scratch}/once") == want
    assert {r.line for r in spark.read.parquet(f"{scratch}/once/rejects").collect()} == {"0099,cut,short"}

    keys = random.Random(1).sample(sorted(files), len(files))
    wrong = _file(*keys[0], ("id\n" + _line("0001", "1k")).encode())
    deliveries = [[files[k] for k in part] for part in (keys[1:8], keys[5:9], keys[9:], keys[:3])]
    for rows in ([wrong], *deliveries):  # exports come late and again, and one is corrected
        add_exports(spark.createDataFrame(rows, FILES), f"{scratch}/parts")
    assert _read(spark, f"{scratch}/parts") == want


def test_the_file_changed_last_counts(spark, scratch):
    old, new = (_file("a", 1, ("id\n" + _line(p, "5k")).encode(), hour) for p, hour in (("1", 1), ("2", 2)))
    rows = [new, (old[0].replace(".csv", "-early.csv"), *old[1:])]
    add_exports(spark.createDataFrame(rows, FILES), scratch)
    assert [r.posting for r in read_history(spark, scratch).collect()] == ["2"]


def test_job_reads_a_folder(spark, tmp_path):
    folder = tmp_path / "in" / "exports" / "board 1"
    folder.mkdir(parents=True)
    (folder / "dt=2026-03-01.csv").write_bytes(("编号\n" + _line("7", "面议")).encode("gbk"))
    main(["posting_history", str(tmp_path / "in"), str(tmp_path / "store"), "--text"])
    assert _read(spark, str(tmp_path / "store")) == [("board 1", "7", "面议", dt.date(2026, 3, 1), dt.date(2026, 3, 1), True)]


def test_sample_exports(spark, tables_dir):
    rows = posting_history(spark, tables_dir)
    assert rows.count() == rows.select("board", "posting", "first_day").distinct().count() > 0
