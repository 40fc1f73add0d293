"""Packing tokenized documents into sequences of fixed length.

Each partition packs its documents online with a fixed number of open windows.
A document goes where it leaves the least room.  If it fits nowhere, its head
tops up the fullest window, which is emitted, and the rest is placed anew.  So
memory stays bounded and windows leave full.  What is open at a partition's end
is merged, first within the partition, then with that of its neighbours.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.token_ids import worker_encoder
from recordflow.llm.word_hashes import text_slices
from recordflow.operators.lineage import save

#: Tokens of a sequence.
SEQUENCE_TOKENS = 2048
#: Windows a partition keeps open.
OPEN_WINDOWS = 64
#: Neighbouring partitions whose last, partly filled windows are merged.
MERGED_PARTITIONS = 256

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])
_PIECES_DDL = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, `offset` bigint, ids binary"

#: doc_id, first token's place in the document, tokens of the document, ids.
Piece = tuple[int | None, int, int, np.ndarray]


def _split(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc_id, start, total, ids = piece
    return (doc_id, start, total, ids[:at]), (doc_id, start + at, total, ids[at:])


def fill_windows(docs: Iterable[Piece], length: int, windows: int) -> Iterator[list[Piece]]:
    """Groups pieces into windows of ``length`` tokens; only the last one may be shorter."""
    opened: list[tuple[int, list[Piece]]] = []  # free tokens and pieces
    for piece in docs:
        while len(piece[3]) >= length:
            full, piece = _split(piece, length)
            yield [full]
        while size := len(piece[3]):
            fitting = [(free, i) for i, (free, _) in enumerate(opened) if free >= size]
            if fitting:
                free, i = min(fitting)
                opened[i] = (free - size, [*opened[i][1], piece])
                if free == size:
                    yield opened.pop(i)[1]
                break
            if len(opened) < windows:
                opened.append((length - size, [piece]))
                break
            free, held = opened.pop(min(range(len(opened)), key=lambda i: opened[i][0]))
            head, piece = _split(piece, free)
            yield [*held, head]
    yield from cut_windows((p for _, held in sorted(opened, key=lambda w: w[0]) for p in held), length)


def cut_windows(pieces: Iterable[Piece], length: int) -> Iterator[list[Piece]]:
    """Puts pieces one after the other and cuts every ``length`` tokens."""
    held, free = [], length
    for piece in pieces:
        while len(piece[3]) >= free:
            head, piece = _split(piece, free)
            yield [*held, head]
            held, free = [], length
        if len(piece[3]):
            held.append(piece)
            free -= len(piece[3])
    if held:
        yield held


def _rows(windows: Iterable[tuple[int, list[Piece]]], per_batch: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for doc_id, start, total, ids in window:
            rows.append((doc_id, start, total, sequence_id, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        if len(rows) >= per_batch:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS
) -> DataFrame:
    """Packs ``docs(doc_id, text)`` into sequences of at most ``length`` tokens.

    A document is its text's ids by the tokenizer file ``tokenizer``, then
    ``end_id``; a null text counts as empty.  One row per piece of a document:
    ``doc_id``, ``start`` (its document's tokens before it), ``doc_tokens``
    (the document's length), ``sequence_id``, ``offset`` (its place in the
    sequence, without gaps) and ``ids`` (little-endian unsigned 32-bit).
    Every token lies in exactly one piece.  Repeated rows and null or repeated
    ids are packed like others; further columns are ignored.  An empty table
    gives no rows.  Only one sequence in `MERGED_PARTITIONS` partitions is
    shorter than ``length``.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = worker_encoder(tokenizer)

        def pieces() -> Iterator[Piece]:
            for some in (s for batch in batches for s in text_slices(batch, 1)):
                ids, first = encoder.encode(some.column(1))
                for doc_id, a, b in zip(some.column(0).to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    yield doc_id, 0, b - a + 1, np.append(ids[a:b], np.uint32(end_id))

        def numbered() -> Iterator[tuple[int, list[Piece]]]:
            for n, window in enumerate(fill_windows(pieces(), length, windows)):
                full = sum(len(p[3]) for p in window) == length
                yield (part << 32) + n if full else -1 - part, window

        yield from _rows(numbered())

    def merged(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table.sort_by([("sequence_id", "descending"), ("offset", "ascending")]).to_pylist()
        pieces = ((r["doc_id"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4")) for r in rows)
        first = (key[0].as_py() << 32) + (1 << 31)
        return pa.Table.from_batches(_rows((first + n, w) for n, w in enumerate(cut_windows(pieces, length))), _PIECES)

    rows = save(docs.select("doc_id", "text").mapInArrow(packed, _PIECES_DDL))
    partial = rows.where("sequence_id < 0").groupBy(F.floor((-1 - F.col("sequence_id")) / MERGED_PARTITIONS))
    return rows.where("sequence_id >= 0").unionByName(partial.applyInArrow(merged, _PIECES_DDL))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
