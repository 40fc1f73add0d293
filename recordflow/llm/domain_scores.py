"""Scoring documents by how much more a target domain expects them than the corpus does.

Two word-pair models share one vocabulary and one form: one of a target set,
one of all documents.  A document's score is the difference of its losses per
word under both (Moore and Lewis, "Intelligent selection of language model
training data", ACL 2010); the lower, the closer it is to the target.

Every word and pair of the corpus has a count of its own.  Texts are shuffled
once, in batches of a few MB.  Each batch sends its distinct words and pairs,
with their counts in it, to buckets by ranges of their hashes; a bucket adds up
what all batches sent and answers each with the sums of its own.  So no process
holds a whole model, and a word that every text has is one number per batch.
With many buckets, a batch deals to a few wide ranges of hashes instead.  In each
range, some batches are added up and dealt on together, until ranges are as
narrow as buckets; answers come back the same way.  So the rows that a batch
sends don't become more as the corpus grows.

Counts of the background are scaled to the size of the target, so that smoothing
treats both alike.  Before a document is scored, the counts of its own text are
taken off, once for each copy.  So no document is judged by its own words, and
all are judged by the same corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.value_buckets import pack_sorted, unpack_sorted
from recordflow.llm.word_hashes import hashed_words, mixed
from recordflow.operators.lineage import save

#: Bytes of text in a batch, and behind the counts of a bucket.
BATCH_BYTES, BUCKET_BYTES = 4 << 20, 16 << 20
#: Ranges of hashes that a batch deals its keys to at most.
MAX_RANGES = 256
#: Occurrences that the word's own frequency counts for in a pair's.
SMOOTHING = 10.0

#: What is counted: the lowest bits of a key, above them are 62 bits of its hash.
_WORD, _PAIR, _TEXT = np.uint64(0), np.uint64(1), np.uint64(2)
_KIND = np.uint64(3)
#: Sums that are kept of each key: over the target and over all documents.
_SUMS = 2

_COUNTS_DDL = "_bucket bigint, _batch bigint, keys binary, counts binary"
_COUNTS = pa.schema([("_bucket", pa.int64()), ("_batch", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_ANSWERS_DDL = "_bucket bigint, _batch bigint, counts binary, sizes array<bigint>"
_ANSWERS = pa.schema([("_bucket", pa.int64()), ("_batch", pa.int64()), ("counts", pa.binary()), ("sizes", pa.list_(pa.int64()))])
_SCORES = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("target_loss", pa.float64()),
                     ("background_loss", pa.float64()), ("loss_difference", pa.float64())])
_SCORES_DDL = "doc_id bigint, n_words bigint, target_loss double, background_loss double, loss_difference double"


def _pack_counts(counts: np.ndarray) -> bytes:
    """Counts with as many bytes as the largest needs, all lowest bytes first."""
    width = (int(counts.max(initial=1)).bit_length() + 7) // 8
    return np.ascontiguousarray(counts, "<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpack_counts(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that `_pack_counts` packed."""
    planes = np.frombuffer(data, np.uint8).reshape(-1, count) if count else np.zeros((0, 0), np.uint8)
    values = np.zeros((count, 8), np.uint8)
    values[:, :len(planes)] = planes.T
    return values.view("<u8").ravel().astype(np.int64)


class _Batch:
    """The documents of a batch with their words and pairs.

    ``keys`` are the distinct ones in order, and those of whole texts.  ``words``
    has the place in them for every word, ``pairs`` for every word after the
    first of its text (those are ``later``), and ``texts`` for every document
    with words (those are ``filled``).  ``text_of`` names each word's document.
    """

    def __init__(self, table: pa.Table):
        marks = table.column("_marks")
        wanted = table.column("doc_id").filter(marks).combine_chunks()
        self.doc_ids = table.column("doc_id").filter(pc.invert(marks)).combine_chunks()
        self.in_target = pc.is_in(self.doc_ids, value_set=wanted).to_numpy(zero_copy_only=False)
        words, first = hashed_words(table.column("text").filter(pc.invert(marks)).combine_chunks(), fold_case=True)
        self.sizes = np.diff(first)
        self.filled = np.flatnonzero(self.sizes)
        self.text_of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = np.arange(len(words)) - first[self.text_of]
        self.later = np.flatnonzero(place)
        pairs = mixed(words[self.later - 1] + words[self.later] * np.uint64(3))
        # Sums over words mixed with their place are equal for texts with the same words in the same order.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words + place.astype(np.uint64)), dtype=np.uint64)])
        texts = mixed(sums[first[1:]] - sums[first[:-1]])[self.filled]
        self.keys, places = np.unique(np.concatenate([
            words & ~_KIND | _WORD, pairs & ~_KIND | _PAIR, texts & ~_KIND | _TEXT]), return_inverse=True)
        self.words, self.pairs, self.texts = np.split(places, [len(words), len(words) + len(pairs)])

    def counts(self) -> np.ndarray:
        """For each sum, the occurrences of every key in this batch."""
        places = np.concatenate([self.words, self.pairs, self.texts])
        wanted = self.in_target[np.concatenate([self.text_of, self.text_of[self.later], self.filled])]
        return np.stack([np.bincount(places[wanted], minlength=len(self.keys)), np.bincount(places, minlength=len(self.keys))])

    def within_text(self, places: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """How often each of these keys occurs in its own text."""
        _, same, counts = np.unique(text_of * len(self.keys) + places, return_inverse=True, return_counts=True)
        return counts[same]


class _Ranges:
    """Ranges of hashes, in ``levels`` steps from all hashes to buckets, each of which cuts a range into ``width``."""

    def __init__(self, buckets: int, most: int):
        self.levels = next(n for n in range(1, 65) if most ** n >= buckets)
        self.width = next(n for n in range(1, most + 1) if n ** self.levels >= buckets)

    def _ends(self, keys: np.ndarray, level: int, first: int) -> np.ndarray:
        """Where the keys of each range from number ``first`` on begin, with a last end."""
        count = self.width ** level
        lowest = np.array([((first + n) << 64) // count for n in range(self.width)], np.uint64)
        return np.append(np.searchsorted(keys, lowest), len(keys))

    def deal(self, keys: np.ndarray, counts: np.ndarray, batch: int, level: int = 1, first: int = 0) -> pa.Table:
        """One row for each range, also for empty ones, which are to be told the sizes."""
        ends = self._ends(keys, level, first)
        parts = [slice(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table([first + np.arange(self.width), np.full(self.width, batch), pa.array([pack_sorted(keys[p]) for p in parts], pa.binary()),
                         pa.array([_pack_counts(counts[:, p]) for p in parts], pa.binary())], schema=_COUNTS)

    def collect(self, keys: np.ndarray, answers: pa.Table, level: int = 1, first: int = 0) -> tuple[np.ndarray, list[int]]:
        """The sums of the keys that were dealt, and the sizes of all these ranges together."""
        answers = answers.sort_by("_bucket")
        sums = np.concatenate([_unpack_counts(data, _SUMS * n).reshape(_SUMS, -1) for data, n in zip(
            answers.column("counts").to_pylist(), np.diff(self._ends(keys, level, first)).tolist(), strict=True)], axis=1)
        return sums, np.sum(answers.column("sizes").to_pylist(), axis=0).tolist()


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of all rows in order, their sums, and where among them each row's keys are."""
    own = [unpack_sorted(keys, np.uint64) for keys in table.column("keys").to_pylist()]
    counts = [_unpack_counts(data, _SUMS * len(keys)).reshape(_SUMS, -1)
              for data, keys in zip(table.column("counts").to_pylist(), own, strict=True)]
    keys, places = np.unique(np.concatenate(own), return_inverse=True)
    sums = np.stack([np.bincount(places, c, len(keys)).astype(np.int64) for c in np.concatenate(counts, axis=1)])
    return keys, sums, np.split(places, np.cumsum([len(k) for k in own])[:-1])


def _answers(table: pa.Table, sums: np.ndarray, places: list[np.ndarray], sizes: list[int]) -> pa.Table:
    """For each row the sums of its keys, and the sizes."""
    return pa.table([table.column("_bucket"), table.column("_batch"), pa.array([_pack_counts(sums[:, part]) for part in places], pa.binary()),
                     pa.array([sizes] * len(places), pa.list_(pa.int64()))], schema=_ANSWERS)


def _add_up(table: pa.Table) -> pa.Table:
    """Answers each batch of a bucket with the sums of its keys over all batches, and with the bucket's sizes.

    Sizes are the bucket's distinct words and, for each sum, how often they occur.
    """
    keys, sums, places = _merged(table)
    words = (keys & _KIND) == _WORD
    return _answers(table, sums, places, [int(words.sum()), *sums[:, words].sum(axis=1).tolist()])


def _summed(counts: DataFrame, ranges: _Ranges, level: int = 1) -> DataFrame:
    """The answers to all rows that were dealt to ranges of this level."""
    if level == ranges.levels:
        return counts.groupBy("_bucket").applyInArrow(_add_up, _ANSWERS_DDL)

    def deal_on(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, sums, _ = _merged(table)
        return ranges.deal(keys, sums, key[1].as_py(), level + 1, key[0].as_py() * ranges.width)

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _, places = _merged(table)
        sums, sizes = ranges.collect(keys, answers, level + 1, key[0].as_py() * ranges.width)
        return _answers(table, sums, places, sizes)

    # As many batches go on together as a range is cut into, so what a task holds stays the same.
    counts = save(counts)
    group = F.floor(F.col("_batch") / ranges.width).alias("_group")
    answers = _summed(counts.groupBy("_bucket", group).applyInArrow(deal_on, _COUNTS_DDL), ranges, level + 1)
    dealt_from = answers.groupBy(F.floor(F.col("_bucket") / ranges.width).alias("_from"), F.col("_batch").alias("_group"))
    return counts.groupBy("_bucket", group).cogroup(dealt_from).applyInArrow(answer, _ANSWERS_DDL)


def _losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Negative log chance of words that occur ``word`` times, after one that occurs ``before`` times (0: a text begins)."""
    alone = (word + 1) / (total + vocabulary)
    return -np.log((pair + SMOOTHING * alone) / (before + SMOOTHING))


def _mean_losses(batch: _Batch, sums: np.ndarray, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """Each text's mean loss per word under the target's model and under that of all documents, both without its copies."""
    copies = np.zeros((_SUMS, len(batch.sizes)), np.int64)
    copies[:, batch.filled] = sums[:, batch.texts]
    others = totals[:, None] - copies * batch.sizes
    scales = others[0] / np.maximum(others, 1)
    own_words = batch.within_text(batch.words, batch.text_of)
    own_pairs = batch.within_text(batch.pairs, batch.text_of[batch.later])
    means = np.zeros((_SUMS, len(batch.sizes)))
    for mean, counts, copied, scale in zip(means, sums, copies[:, batch.text_of], scales[:, batch.text_of], strict=True):
        word = (counts[batch.words] - copied * own_words) * scale
        before, pair = np.zeros(len(word)), np.zeros(len(word))
        before[batch.later] = word[batch.later - 1]
        pair[batch.later] = (counts[batch.pairs] - copied[batch.later] * own_pairs) * scale[batch.later]
        losses = _losses(word, before, pair, others[0][batch.text_of], vocabulary)
        mean += np.bincount(batch.text_of, losses, len(mean)) / np.maximum(batch.sizes, 1)
    return means


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, loss_difference`` of every row of ``docs(doc_id, text)``.

    ``target`` has the ``doc_id`` of the documents that show the target domain;
    ids that are null, repeated or not in ``docs`` change nothing.  Losses are
    means over all words of the text, in nats, with A-Z in lower case.  They are
    null for null texts and texts without words.  Every row comes back once;
    further columns are ignored.  With no target documents, both models are
    uniform.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, ranges = total // BATCH_BYTES + 1, _Ranges(total // BUCKET_BYTES + 1, MAX_RANGES)
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    # The target's ids go to the batches of their documents, as rows of their own.
    wanted = target.select(F.col("doc_id").cast("bigint")).where("doc_id is not null").distinct()
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.lit(False).alias("_marks")).unionByName(
        wanted.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("_marks")))
    batched = rows.withColumn("_batch", F.pmod(place, F.lit(batches)))

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        batch = _Batch(table)
        return ranges.deal(batch.keys, batch.counts(), key[0].as_py()) if len(batch.keys) else _COUNTS.empty_table()

    def score(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _SCORES.empty_table()
        batch = _Batch(table)
        means, none = np.zeros((2, len(batch.sizes))), batch.sizes == 0
        if len(batch.keys):
            sums, (vocabulary, *totals) = ranges.collect(batch.keys, answers)
            means = _mean_losses(batch, sums, np.array(totals), vocabulary)
        return pa.table([batch.doc_ids, batch.sizes, pa.array(means[0], mask=none), pa.array(means[1], mask=none),
                         pa.array(means[0] - means[1], mask=none)], schema=_SCORES)

    sums = _summed(batched.groupBy("_batch").applyInArrow(count, _COUNTS_DDL), ranges)
    return batched.groupBy("_batch").cogroup(sums.groupBy("_batch")).applyInArrow(score, _SCORES_DDL)


def document_domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents against those that are labelled as of high quality and not toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs, labels.where("quality = 1 and toxic = 0"))
