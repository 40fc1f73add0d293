"""WARC archives: exact round trips, and ranges of any size against reading from end to end, on pages made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random

import pytest

from recordflow.llm import warc
from recordflow.llm.warc import archived_pages, parse_record, read_archives, records_between, write_pages


def _digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(2)
    texts = ["<p>" + "".join(chr(rng.randrange(32, 900)) for _ in range(rng.randrange(3000))) for _ in range(60)]
    texts += texts[:20] + [None] * 30 + ["", "\r\n\r\nWARC/1.1\r\n\r\n", "x" * 3_000_000]
    return [(n * 7 % 113 - 5, f"http://host/{n}\r\nWARC-Type: {n}" if n % 9 else None, text) for n, text in enumerate(texts)]


def test_round_trip(spark, scratch, pages):
    rows = spark.createDataFrame([(*p, "clash") for p in pages], "page_id bigint, url string, html string, length string").repartition(5)
    first = {}
    for page_id, _, text in pages:
        first[text or ""] = min(first.get(text or "", page_id), page_id)
    files = write_pages(rows, f"{scratch}/all")
    found = {r.record_id: r for r in read_archives(files, range_bytes=5000).collect()}
    assert len(found) == len(pages)
    for page_id, url, text in pages:
        r, original = found[f"<urn:page:{page_id}>"], first[text or ""]
        assert (r.payload_digest, r.payload_bytes) == (_digest(text), len((text or "").encode()))
        assert r.target_uri == (url.replace("\r\n", "%0D%0A").replace(" ", "%20") if url else f"urn:page:{page_id}")
        if original == page_id:
            assert (r.type, r.refers_to, r.payload.decode()) == ("response", None, text or "")
        else:
            assert (r.type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{original}>", None)
    small = read_archives(write_pages(rows, f"{scratch}/large", least_bytes=1), payloads=False)
    assert small.where("payload_bytes = 0 and type = 'response' and refers_to is null and payload is null").count() == 31


def test_odd_pages(spark, scratch):
    # repeated rows, pages without an id, and none at all
    rows = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (2, "u", "a"), (None, "u", "a"), (None, "u", "b"), (None, None, "b")],
                                 "page_id bigint, url string, html string")
    found = read_archives(write_pages(rows, f"{scratch}/odd")).select("type", "refers_to").collect()
    assert sorted(map(str, map(tuple, found))) == ["('response', None)"] * 4 + ["('revisit', '<urn:page:1>')"] * 2
    assert read_archives(write_pages(rows.limit(0), f"{scratch}/none")).isEmpty()


@pytest.mark.parametrize("block", [3, 20, 1 << 20])
def test_ranges_find_each_record_once(monkeypatch, block):
    monkeypatch.setattr(warc, "BLOCK_BYTES", block)
    rng = random.Random(1)
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    fake = gzip.compress(b"not a record") + b"\x1f\x8b\x08\x00 \x1f\x8b"
    bodies = [rng.randbytes(rng.randrange(400)) + fake * (n % 3) for n in range(40)]
    # level 0 leaves what looks like members inside as it is
    members = [gzip.compress(record % (len(body), body), n % 2 * 6) for n, body in enumerate(bodies)]
    whole = b"".join(members)

    def payloads(data, step):
        return [parse_record(r)["payload"] for at in range(0, len(data), step)
                for r in records_between(io.BytesIO(data), len(data), at, min(at + step, len(data)))]

    for step in (1, 7, 100, 1000, len(whole)):
        assert payloads(whole, step) == bodies
    damaged = b"".join([*members[:5], members[5][:-9], *members[6:-1], members[-1][:-1]])
    for step in (50, len(damaged)):
        assert payloads(damaged, step) == bodies[:5] + bodies[6:-1]
    assert payloads(b"\x1f\x8b\x08 no archive", 5) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_of_the_sample_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.exists(f"{tables}/pages.parquet"):
        pytest.skip("no such tables")
    pages = spark.read.parquet(f"{tables}/pages.parquet").orderBy("page_id").collect()
    first = {}
    for r in pages:
        first.setdefault(r.html or "", r.page_id)
    want = [(r.page_id, len((r.html or "").encode()), _digest(r.html), *(
        ("response", None) if first[r.html or ""] == r.page_id else ("revisit", first[r.html or ""]))) for r in pages]
    assert list(map(tuple, archived_pages(spark, tables).orderBy("page_id").collect())) == want
