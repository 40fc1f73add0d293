"""Loading folders of text files, with true byte offsets and an encoding for each file.  All files are made up for the test."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from recordflow.sources.folders import cut_lines, load_text_folder


def _write(folder, files):
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)


def _lines(data):
    """``(byte offset, line)`` of a whole file, by a pattern for lines and their ends."""
    return [(m.start(), m[1]) for m in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|\Z)", data) if m[0]]


FILES = {
    "a.txt": b"one\ntwo\r\n\r\n\rthree\r\rfour",
    "sub/b 1+2%.txt": "é\r\n中文\n".encode(),
    "sub/dt=1/gbk.csv": "中文,1\r\n维修\n".encode("gbk"),
    "sub/dt=1/last.csv": "text é\n".encode() * 9 + "中文".encode("gbk"),
    "cut.txt": "中\n".encode("gbk") + b"\xd6\n\xd6",
    "mark.txt": b"\xef\xbb\xbfx\r\ny\n", "mark2.txt": b"\xef\xbb\xbfx\ny", "only_mark.txt": b"\xef\xbb\xbf",
    "cr.txt": b"a\rb\r", "crlf.txt": b"\r\n", "lf.txt": b"\n\n", "empty.txt": b"", "end.txt": b"x\n\r",
    "_SUCCESS": b"x\n", ".hidden": b"x\n", "_tmp/a=1/x.txt": b"x\n", "sub/_a=b": b"x\n",
}


def test_lines_add_up_to_their_files(spark, scratch):
    _write(f"{scratch}/in put", FILES)
    found = load_text_folder(spark, f"{scratch}/in put").collect()
    want = []
    for name, data in FILES.items():
        if not re.search("(^|/)[_.]", name):
            try:
                data.decode()
                encoding = "UTF-8"
            except UnicodeDecodeError:
                encoding = "GBK"
            want += [(name, at, line.decode(encoding.lower(), "replace"), encoding) for at, line in _lines(data)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_offsets_do_not_depend_on_splits(spark, scratch):
    rng = random.Random(3)
    data = b"".join(b"w" * rng.randrange(60) + rng.choice([b"\n", b"\r\n", b"\r"]) for _ in range(5000)) + b"end"
    _write(f"{scratch}/big", {"a/long.txt": data, "b.txt": data[:1000]})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        found = load_text_folder(spark, f"{scratch}/big").where("file = 'a/long.txt'").orderBy("byte_offset").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.byte_offset, r.value.encode()) for r in found] == _lines(data)


@pytest.mark.parametrize("rows", [1, 3, 100])
def test_lines_are_cut_alike_in_any_batches(rows):
    values = [b"a\rb", b"", b"\r", b"c\r", b"\r\rd", b"e"]
    splits = [0, 0, 0, 4, 4, 0]
    files = [1, 1, 1, 1, 1, 2]
    table = pa.RecordBatch.from_pydict({"_file": files, "_split": splits, "value": values})
    cut = [r for b in cut_lines(table.slice(i, rows) for i in range(0, 6, rows)) for r in b.to_pylist()]
    assert [(r["at"], r["value"]) for r in cut] == [
        (0, b"a"), (2, b"b"), (4, b""), (5, b""), (0, b"c"), (3, b""), (4, b""), (5, b"d"), (0, b"e")]
    assert np.array([r["size"] for r in cut]).tolist() == [2, 2, 1, 2, 3, 1, 1, 2, 2]
