"""Web pages in WARC archives, written without repeating payloads and read in byte ranges.

An archive is a row of gzip members with one record each.  Only the first page
with a payload carries it, in a ``response`` record; pages with the same payload
become ``revisit`` records, which name that page and state digest and size.

Archives can be of any size, as several tasks read one.  Each has a range of
bytes and searches it for the magic number of gzip.  That can turn up inside
compressed data too, so a place only counts as the start of a record if what
follows unpacks and begins with the headers of one.  A task owns the records that
begin in its range and reads the last of them to its end, beyond the range.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.word_hashes import text_slices
from recordflow.operators.lineage import save
from recordflow.session import checkpoint_dir

#: Bytes of an archive that one task searches, that are read at once, and that are unpacked at once.
RANGE_BYTES, BLOCK_BYTES, PIECE_BYTES = 64 << 20, 1 << 20, 1 << 14
#: Start of a gzip member with deflated content.
_MAGIC = b"\x1f\x8b\x08"
_VERSION, _END = b"WARC/", b"\r\n\r\n"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")

FILES_DDL = "path string, length bigint"
_RECORDS_DDL = ("record_id string, type string, date string, target_uri string, refers_to string, "
                "payload_digest string, payload_bytes bigint, payload binary")


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:/", "file:///", 1))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_uri(page_id: int | None) -> str:
    """The record id of a page; one without an id gets a random one."""
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, first: int | None, date: str) -> bytes:
    """A record with its headers; a revisit of page ``first`` if there is no payload."""
    record_id = page_uri(page_id)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    uri = _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url or record_id[1:-1])
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    if payload is None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": page_uri(first),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + _END


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes ``pages(page_id, url, html)`` to archives under ``folder``; returns them as ``path, length``.

    The payload is ``html`` in UTF-8, empty for null.  Of pages with equal
    payloads of at least ``least_bytes``, the one with the smallest id has the
    response and the others revisit it; rows that repeat its id are responses
    too, and so are pages without an id if no other has their payload.  A null
    url is written as the record's own id; blanks and control characters in urls
    are percent-encoded.  Further columns are ignored; an empty table gives no
    archive.  ``folder`` is a path or URI that all executors reach.  What lost or
    repeated tasks left there is not in the result.
    """
    html = F.coalesce("html", F.lit(""))
    digest, size = F.sha1(html.cast("binary")), F.octet_length(html)
    copies = pages.where(size >= least_bytes).groupBy(digest.alias("_digest")).agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # Saved, so that its size is known: where few payloads repeat, pages need no shuffle, else a frequent payload can be split.
    copies = save(copies.where("_n > 1 and _first is not null").select("_digest", "_first"))
    found = pages.select("page_id", "url", html.alias("html"), digest.alias("_digest"), size.alias("_size")).join(copies, "_digest", "left")
    again = F.col("_first").isNotNull() & (F.col("_size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("_first"))
    rows = found.select(F.when(~again, F.col("html")).alias("html"), "page_id", "url", "_digest", "_size", "_first")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (part.to_pylist() for batch in batches for part in text_slices(batch, 0) if part.num_rows)
        some = next(slices, None)
        if some is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        store, local = _opened(path)
        store.create_dir(os.path.dirname(local), recursive=True)
        length = 0
        with store.open_output_stream(local, compression=None) as out:
            while some is not None:
                for r in some:
                    payload = None if r["html"] is None else r["html"].encode()
                    digest = base64.b32encode(bytes.fromhex(r["_digest"])).decode()
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(_record(r["page_id"], r["url"], payload, digest, r["_size"], r["_first"], date)) + packer.flush()
                    out.write(member)
                    length += len(member)
                some = next(slices, None)
        yield pa.RecordBatch.from_pydict({"path": [path], "length": [length]})

    return save(rows.mapInArrow(write, FILES_DDL))


class _Blocks:
    """An open file read in blocks, the last of which is kept."""

    def __init__(self, file, size: int):
        self._file, self.size = file, size
        self._at, self._data = 0, b""

    def _load(self, at: int) -> int:
        """Makes the block hold at least three bytes from ``at`` on, unless the file ends; returns where they are."""
        if not self._at <= at <= self._at + len(self._data) - len(_MAGIC):
            self._file.seek(at)
            self._at, self._data = at, self._file.read(BLOCK_BYTES)
        return at - self._at

    def read(self, at: int, most: int) -> bytes:
        begin = self._load(at)
        return self._data[begin:begin + most]

    def next_magic(self, at: int, stop: int) -> int | None:
        """Where the next magic number at or after ``at`` begins, if before ``stop``."""
        while at < stop:
            begin = self._load(at)
            found = self._data.find(_MAGIC, begin)
            if found >= 0:
                return self._at + found if self._at + found < stop else None
            at = max(self._at + len(self._data) - len(_MAGIC), at) + 1
        return None


def _unpacked(blocks: _Blocks, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``at``, and where the member ends; None if there is no whole record."""
    unpacker, parts, head = zlib.decompressobj(wbits=31), [], b""
    try:
        while not unpacker.eof:
            data = blocks.read(at, PIECE_BYTES)
            plain = unpacker.decompress(data)
            head = (head + plain)[:len(_VERSION)]
            if not data or not _VERSION.startswith(head):
                return None
            at += len(data) - len(unpacker.unused_data)
            parts.append(plain)
    except zlib.error:
        return None
    record = b"".join(parts)
    return (record, at) if _END in record else None


def records_between(file, size: int, start: int, stop: int) -> Iterator[bytes]:
    """Records that begin at ``start`` or later, but before ``stop``, in an open archive of ``size`` bytes.

    Damaged records are passed over.
    """
    blocks, at = _Blocks(file, size), start
    while (at := blocks.next_magic(at, stop)) is not None:
        found = _unpacked(blocks, at)
        if found is None:
            at += 1
        else:
            record, at = found
            yield record


def _headers(text: bytes) -> dict[str, str]:
    """Header fields by their names in lower case."""
    lines = re.sub(r"\r\n[ \t]+", " ", text.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """A record's main headers, payload, and the digest and size of the full payload.

    For records of HTTP messages, what follows the HTTP headers is the payload,
    otherwise all that follows the record's own.  Revisits have none; digest and size
    are those that they state.  Elsewhere both are taken from the payload itself.
    """
    head, _, rest = record.partition(_END)
    fields = _headers(head)
    payload, http = rest[:int(fields.get("content-length", len(rest)))], {}
    if fields.get("content-type", "").startswith("application/http"):
        message, _, payload = payload.partition(_END)
        http = _headers(message)
    found = {"record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "date": fields.get("warc-date"),
             "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to")}
    if found["type"] == "revisit":
        stated = http.get("content-length", "")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        return found | {"payload_digest": digest, "payload_bytes": int(stated) if stated.isdecimal() else None, "payload": None}
    return found | {"payload_digest": payload_digest(payload), "payload_bytes": len(payload), "payload": payload}


def read_archives(files: DataFrame, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the gzip-compressed archives ``files(path, length)``, as :func:`parse_record` has them.

    Without ``payloads`` that column is null.  A file that is no archive gives no
    rows.  An archive kept in another one must itself be compressed there, or a
    range that begins inside it takes its records for those of the outer one.
    """
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint"))
    ranges = files.select("path", "length", F.explode(starts).alias("start"))
    schema = pa.schema([(name, pa.int64() if kind == "bigint" else pa.binary() if kind == "binary" else pa.string())
                        for name, kind in (column.split() for column in _RECORDS_DDL.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for batch in batches for r in batch.to_pylist()):
            store, local = _opened(r["path"])
            with store.open_input_file(local) as file:
                rows, size = [], 0
                for record in records_between(file, r["length"], r["start"], min(r["start"] + range_bytes, r["length"])):
                    rows.append(parse_record(record) | ({} if payloads else {"payload": None}))
                    size += len(rows[-1]["payload"] or b"") + 500
                    if size > BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, _RECORDS_DDL)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to archives and reads them back: size and digest of each payload, and the page that has it."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    files = write_pages(pages, f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}")

    def page(uri: str) -> F.Column:
        return F.regexp_extract(uri, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")

    return read_archives(files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
