"""Token ids in compressed files that can be read one document at a time.

A file is a row of independent zstandard frames, one per document, and ends in
two frames that decompressors skip:

* the index: one byte with the width of an id (2 or 4), then the document ids
  as little-endian signed 64-bit integers, where the lowest one stands for null;
* the seek table of the public zstandard seekable format: compressed size, plain
  size and checksum of every frame before it, then their number.

So any zstandard tool can decompress a whole file, and a reader that wants some
documents fetches the tail, then only their frames.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.token_ids import worker_encoder
from recordflow.llm.word_hashes import text_slices
from recordflow.session import checkpoint_dir

#: Magic numbers of the zstandard formats: a skipped frame, the seek table's frame, the end of a seek table.
_INDEX_FRAME, _SEEK_FRAME, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: The seek table holds a checksum for each frame.
_WITH_CHECKSUMS = 0x80
_NULL_ID = np.iinfo(np.int64).min
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])

_FILES_DDL = "part int, path string, documents bigint, tokens bigint"


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:/", "file:///", 1))


def _checksum(data: bytes) -> int:
    """The lowest 32 bits of XXH64, as the seekable format has it."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_file(out, documents: Iterable[tuple[int | None, np.ndarray]], width: int) -> tuple[int, int]:
    """Writes (document id, token ids) pairs to an open file; returns how many documents and tokens.

    Raises ValueError if an id doesn't fit in ``width`` bytes.
    """
    compressor, doc_ids, entries, tokens = zstandard.ZstdCompressor(level=3), [], [], 0
    for doc_id, ids in documents:
        if len(ids) and int(ids.max()) >> 8 * width:
            raise ValueError(f"token id {ids.max()} doesn't fit in {width} bytes")
        plain = ids.astype(f"<u{width}").tobytes()
        frame = compressor.compress(plain)
        out.write(frame)
        doc_ids.append(_NULL_ID if doc_id is None else doc_id)
        entries.append((len(frame), len(plain), _checksum(plain)))
        tokens += len(ids)
    index = bytes([width]) + np.array(doc_ids, "<i8").tobytes()
    out.write(struct.pack("<II", _INDEX_FRAME, len(index)) + index)
    entries.append((len(index) + 8, 0, _checksum(b"")))
    table = np.array(entries, _ENTRY).tobytes()
    out.write(struct.pack("<II", _SEEK_FRAME, len(table) + 9) + table)
    out.write(struct.pack("<IBI", len(entries), _WITH_CHECKSUMS, _SEEK_END))
    return len(doc_ids), tokens


class TokenFile:
    """Reads documents from an open, seekable file that `write_file` wrote."""

    def __init__(self, file, size: int):
        self._file = file
        file.seek(size - 9)
        frames, _, end = struct.unpack("<IBI", file.read(9))
        if end != _SEEK_END:
            raise ValueError("the file has no seek table at its end")
        file.seek(size - 9 - frames * _ENTRY.itemsize)
        entries = np.frombuffer(file.read(frames * _ENTRY.itemsize), _ENTRY)
        starts = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
        file.seek(int(starts[-2]) + 8)
        index = file.read(int(entries["packed"][-1]) - 8)
        self.width = index[0]
        self.doc_ids = np.frombuffer(index, "<i8", offset=1)
        self._entries, self._starts = entries[:-1], starts[:-2]
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def lengths(self) -> np.ndarray:
        """Tokens of each document, known without decompressing any."""
        return self._entries["plain"].astype(np.int64) // self.width

    def ids(self, n: int) -> np.ndarray:
        """Token ids of the file's ``n``-th document; raises ValueError if they are damaged."""
        packed, plain, check = self._entries[n].tolist()
        self._file.seek(int(self._starts[n]))
        data = self._decompressor.decompress(self._file.read(packed), max_output_size=plain)
        if _checksum(data) != check:
            raise ValueError(f"checksum of document {n} doesn't match")
        return np.frombuffer(data, f"<u{self.width}").astype(np.uint32)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, width: int = 2) -> None:
    """Writes the token ids of ``docs(doc_id, text)`` to files under ``folder``, in order of ``doc_id``.

    Each document ends in ``end_id``; a null text counts as empty.  Null ids
    come first, rows with equal ids are ordered by text.  ``width`` is the
    number of bytes per id, 2 or 4; an id that doesn't fit raises an error.  ``folder`` is a path or URI that all executors
    reach.  The files that belong to the result are listed in its table
    ``files``; what a lost or repeated task left beside them is not.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), worker_encoder(tokenizer)

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for some in (s for batch in batches for s in text_slices(batch, 1)):
                ids, first = encoder.encode(some.column(1))
                for doc_id, a, b in zip(some.column(0).to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    yield doc_id, np.append(ids[a:b], np.uint32(end_id))

        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        store, path = _opened(f"{folder}/{name}")
        store.create_dir(os.path.dirname(path), recursive=True)
        with store.open_output_stream(path, compression=None) as out:
            count, tokens = write_file(out, documents(), width)
        if count:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [name],
                                              "documents": [count], "tokens": [tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(written, _FILES_DDL).write.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document under ``folder``.

    ``start`` counts the tokens of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_FILES_DDL).parquet(f"{folder}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, before in ((r["path"], r["before"]) for b in batches for r in b.to_pylist()):
            store, local = _opened(f"{folder}/{path}")
            with store.open_input_file(local) as file:
                tokens = TokenFile(file, file.size())
                lengths = tokens.lengths()
                starts = before + np.cumsum(lengths) - lengths
                for at in range(0, len(tokens), 500):
                    some = range(at, min(at + 500, len(tokens)))
                    doc_ids = tokens.doc_ids[at:at + 500]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID), "start": starts[at:at + 500],
                        "n_tokens": lengths[at:at + 500], "ids": [tokens.ids(n).astype("<u4").tobytes() for n in some],
                    })

    return files.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reads them back: place, length and checksum of each."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
