"""Removing passages that occur more than once, in the same document or another.

A passage is a window of ``size`` words.  Every window holds a whole block of
about half its size, wherever the blocks of a text begin.  So only the blocks
that lie end to end from each text's start are indexed, and all rolling windows
of block size are looked up among them.  Around each hit, the full windows are
compared; overlapping equal windows add up to the longest exact repeats.

Texts are shuffled once, in batches of a few MB.  What batches compare are
sorted arrays of distinct hashes, dealt into buckets by value; a bucket answers
each batch with those of its hashes that others have too.  A passage in a third
of all documents is thus one number from each batch that has it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.value_buckets import VALUES, VALUES_DDL, dealt, marked, shared_values
from recordflow.llm.word_hashes import hashed_words, whole_windows, window_hashes

#: Words of a passage.
WINDOW_WORDS = 35
#: Bytes of text in a batch, and behind the hashes of a bucket.
BATCH_BYTES = 3 << 20

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _cut(text: bytes, keep: np.ndarray) -> bytes:
    """The words to keep, each with the white space before it."""
    ends = np.fromiter((m.end() for m in _WORD.finditer(text)), np.int64, len(keep))
    edges = np.flatnonzero(np.diff(keep.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return b"".join(text[ends[a - 1] if a else 0:ends[b - 1]] for a, b in edges.tolist())


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """``docs`` without repeated passages, with the columns ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``size`` words that also begins anywhere
    else in the input; runs are compared as given, so all copies of a passage go.
    Words are what stands between ASCII white space, compared byte for byte.
    Kept words keep the white space before them, and texts without repeats stay
    as they are.  Every row comes back once; a null text stays null with 0
    words.  Equal rows are copies of each other and lose what they share.
    Input columns named ``n_words`` or ``n_removed`` are replaced.

    Full windows are compared by 63 bits of a hash besides their bucket: two
    different ones among 10 billion are taken for equal with odds of 1 in 10.
    """
    block = (size + 1) // 2
    docs = docs.drop("n_words", "n_removed")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = total // BATCH_BYTES + 1
    batched = docs.withColumn("_batch", F.pmod(F.xxhash64(*[c for c in docs.columns if c != text], F.octet_length(text)), F.lit(parts)))

    def bucket(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)

    def blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes, text starts, and where rolling blocks begin in texts of at least ``size`` words, with their hashes."""
        words, first = hashed_words(table.column(text).combine_chunks())
        long_text = np.repeat(np.diff(first) >= size, np.diff(first))
        at = np.flatnonzero(whole_windows(first, block) & long_text)
        return words, first, at, window_hashes(words, block)[at]

    def short(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << 30) - 1)).astype(np.uint32)

    def probe(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, first, at, hashes = blocks(table)
        place = at - first[np.searchsorted(first, at, "right") - 1]
        indexed = (place % block == 0).astype(np.uint32)
        return dealt(key[0].as_py(), bucket(hashes), short(hashes) << np.uint32(2) | indexed << np.uint32(1), 2)

    def full_windows(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(whole_windows(first, size))
        return at, window_hashes(words, size)[at]

    def extend(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers) or not len(table):
            return VALUES.empty_table()
        words, first, at, hashes = blocks(table)
        hits = np.zeros(len(words) + 1, np.int64)
        hits[at[marked(answers, bucket(hashes), short(hashes), np.uint32)] + 1] = 1
        hits = np.cumsum(hits)
        at, hashes = full_windows(words, first)
        hashes = hashes[hits[at + size - block + 1] > hits[at]]
        return dealt(key[0].as_py(), bucket(hashes), hashes << np.uint64(1), 1)

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        words, first = hashed_words(table.column(text).combine_chunks())
        covered = np.zeros(len(words) + 1, np.int64)
        if len(answers):
            at, hashes = full_windows(words, first)
            at = at[marked(answers, bucket(hashes), hashes & np.uint64((1 << 63) - 1), np.uint64)]
            covered += np.bincount(at, minlength=len(covered)) - np.bincount(at + size, minlength=len(covered))
        keep = np.cumsum(covered)[:-1] == 0
        removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[first])
        texts = table.column(text).combine_chunks()
        changed = np.flatnonzero(removed)
        new = pa.array([_cut(texts[n].as_py().encode(), keep[first[n]:first[n + 1]]) for n in changed.tolist()], pa.binary())
        texts = pc.replace_with_mask(texts, pa.array(removed > 0), new.cast(texts.type))
        table = table.set_column(table.column_names.index(text), text, texts).drop_columns("_batch")
        return table.append_column("n_words", pa.array(np.diff(first))).append_column("n_removed", pa.array(removed))

    found = batched.groupBy("_batch").applyInArrow(probe, VALUES_DDL)
    blocks_of = shared_values(found, np.uint32, 2, 3)
    windows = batched.groupBy("_batch").cogroup(blocks_of.groupBy("_batch")).applyInArrow(extend, VALUES_DDL)
    repeated = shared_values(windows, np.uint64, 1, 1)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return batched.groupBy("_batch").cogroup(repeated.groupBy("_batch")).applyInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of each document, with a checksum of the words that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(words).cast("binary"), 256).alias("kept_sha256")
    )
