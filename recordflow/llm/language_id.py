"""Telling a text's language from the short byte sequences in it.

Each run of one to three bytes has a hashed embedding.  A text is the average of
its runs' embeddings, and a linear softmax layer names the language.  Both are
trained together by stochastic gradient descent on a bounded sample of labelled
texts.  The softmax is then calibrated on texts that the training left out: one
temperature makes its probabilities honest.  A text is rejected when its best
language is, by that probability, more likely wrong than right.

For predictions, embeddings and layer are multiplied out into one small table,
so a text costs a few lookups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.word_hashes import text_bytes, text_slices

#: Hashed runs of bytes, and dimensions of their embeddings.
BUCKETS, DIMENSIONS = 1 << 13, 16
#: Labelled texts that are used at most: a sample of this size trains the model as well as more do.
SAMPLE_ROWS = 3000
#: Calibrated chance under which a prediction is rejected.
LEAST_SCORE = 0.5
#: What is predicted for texts without letters.
UNDETERMINED = "und"

#: Bytes of text that are looked up at once.
_STEP = 1 << 20
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32  # A-Z like a-z
_FOLDED[:65] = 32  # blanks, digits and signs are all alike
_RUNS = (1, 2, 3)


@dataclass
class LanguageModel:
    """Scores of every hashed run for every language, with the calibrated temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float


def _hashed_runs(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of each run of ``size`` bytes."""
    code = _FOLDED[data[:len(data) - size + 1]] + np.uint32(size << 24)
    for k in range(1, size):
        code = code * np.uint32(257) + _FOLDED[data[k:len(data) - size + 1 + k]]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _frequencies(text: np.ndarray) -> np.ndarray:
    """The share of each bucket among a text's runs."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), _STEP):
        for size in _RUNS:
            counts += np.bincount(_hashed_runs(text[at:at + _STEP + size - 1], size), minlength=BUCKETS)
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def _average_scores(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """For each text the mean of its runs' rows in ``table``."""
    data, bounds = text_bytes(texts)
    sums, counts = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    columns = np.ascontiguousarray(table.T)
    for low in range(int(bounds[0]), int(bounds[-1]), _STEP):
        high = min(low + _STEP, int(bounds[-1]))
        first, last = np.searchsorted(bounds, low, "right") - 1, np.searchsorted(bounds, high, "left")
        for size in _RUNS:
            runs = _hashed_runs(data[low:min(high + size - 1, int(bounds[-1]))], size)
            begin = np.clip(bounds[first:last], low, high) - low
            end = np.clip(bounds[first + 1:last + 1] - size + 1, low, high) - low
            some = np.flatnonzero(end > begin)
            if not len(some):
                continue
            cuts = np.column_stack([begin[some], end[some]]).ravel()
            cuts = cuts[:-1] if cuts[-1] >= len(runs) else cuts
            counts[first + some] += end[some] - begin[some]
            for c, column in enumerate(columns):
                sums[first + some, c] += np.add.reduceat(column[runs], cuts)[::2]
    return sums / np.maximum(counts, 1)[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _descend(x: np.ndarray, y: np.ndarray, classes: int, epochs: int, rate: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings times layer, and bias, after stochastic gradient descent in small batches."""
    embeddings = rng.normal(0, 0.1, (x.shape[1], DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, classes)).astype(np.float32), np.zeros(classes, np.float32)
    steps = epochs * -(-len(x) // 32)
    for step in range(steps):
        own = rng.integers(0, len(x), 32)
        batch, now = x[own], rate * (1 - step / steps)
        hidden = batch @ embeddings
        wrong = _softmax(hidden @ layer + bias).astype(np.float32)
        wrong[np.arange(len(own)), y[own]] -= 1
        wrong /= len(own)
        back = wrong @ layer.T
        layer -= now * (hidden.T @ wrong)
        bias -= np.float32(now * 0.01) * wrong.sum(axis=0)
        embeddings -= np.float32(now * 100) * (batch.T @ back)
    return embeddings @ layer, bias


def _shares(texts: dict[str, int], rows: int) -> dict[str, int]:
    """How many of each language's texts are used: as many of each, and what one can't fill goes to the others."""
    shares, left = {}, rows
    for n, lang in enumerate(sorted(texts, key=lambda lang: (texts[lang], lang))):
        shares[lang] = min(texts[lang], max(1, left // (len(texts) - n)))
        left -= shares[lang]
    return shares


def _cut(share: int, texts: int) -> int:
    """A hash that hardly ever has fewer than ``share`` of so many ``texts`` up to it."""
    return min(int((share + 5 * share ** 0.5 + 10) / texts * 2 ** 64), 2 ** 64 - 1) - 2 ** 63


def train(docs: DataFrame, epochs: int = 20, rate: float = 0.5, rows: int = SAMPLE_ROWS, seed: int = 5) -> LanguageModel:
    """A model of the languages in ``docs(text, lang)``.

    Rows with a null ``lang`` or a text without letters teach nothing, and copies
    count once.  Of the others, ``rows`` texts are used, shared out evenly among
    the languages, but at least one of each: those with the smallest hashes.  A
    fifth of each language's texts is for calibration only, where they weigh as
    much as all texts of their language.  Without any, the model knows no language.
    """

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            found = [_frequencies(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            places = [np.flatnonzero(f).astype("<u2") for f in found]
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column(1), "order": batch.column(2), "places": [p.tobytes() for p in places],
                "shares": [f[p].tobytes() for f, p in zip(found, places, strict=True)]})

    usable = docs.where(F.col("lang").isNotNull() & has_letters("text")).select("text", "lang", F.xxhash64("text", F.lit(seed)).alias("_order"))
    texts = {r["lang"]: r["texts"] for r in usable.groupBy("lang").agg(F.count_distinct("_order").alias("texts")).collect()}
    if not texts:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    shares = _shares(texts, rows)
    # Cuts by hash leave a few texts too many, so that no language's texts need be sorted in one place.
    cuts = docs.sparkSession.createDataFrame([(lang, _cut(shares[lang], texts[lang])) for lang in texts], "lang string, _cut bigint")
    chosen = usable.join(F.broadcast(cuts), "lang").where("_order <= _cut").dropDuplicates(["lang", "_order"]).select("text", "lang", "_order")
    found = chosen.mapInArrow(frequencies, "lang string, order bigint, places binary, shares binary").collect()
    found.sort(key=lambda r: (r["lang"], r["order"]))
    sample = [r for lang, own in groupby(found, key=lambda r: r["lang"]) for r in islice(own, shares[lang])]
    languages = sorted({r["lang"] for r in sample})
    x, y = np.zeros((len(sample), BUCKETS), np.float32), np.array([languages.index(r["lang"]) for r in sample])
    for row, own in zip(sample, x, strict=True):
        own[np.frombuffer(row["places"], "<u2")] = np.frombuffer(row["shares"], np.float32)

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    of_language = [order[y[order] == n] for n in range(len(languages))]
    left_out = np.concatenate([own[:len(own) // 5] for own in of_language])
    taught = rng.permutation(np.concatenate([own[len(own) // 5:] for own in of_language]))
    table, bias = _descend(x[taught], y[taught], len(languages), epochs, rate, rng)
    temperature = 1.0
    if len(left_out):
        scores, own = x[left_out] @ table + bias, y[left_out]
        weights = np.array([texts[lang] / shares[lang] for lang in languages])[own]
        doubt = 1 / (len(own) + 2)  # a sample without errors doesn't prove that there are none

        def loss(t: float) -> float:
            chances = np.maximum(_softmax(scores / t), 1e-12)
            right = chances[np.arange(len(own)), own]
            return -np.average((1 - doubt) * np.log(right) + doubt * np.log(np.maximum(1 - right, 1e-12)), weights=weights)

        temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    return LanguageModel(languages, table, bias, float(temperature))


def has_letters(text: str) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the calibrated chance that ``lang_pred`` is right.  Texts that
    score below ``least_score`` are not ``accepted``.  Null texts and texts
    without letters get `UNDETERMINED` with score 0 and are not accepted.
    Predictions see the whole ``text`` and no other column.  Every row comes
    back once; input columns named like a new one are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    names = [*docs.columns]
    marked = docs.withColumn("_letters", has_letters("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = names.index("text")
        for batch in batches:
            for part in text_slices(batch, text):
                known = np.array(part.column(len(names)).to_pylist(), bool) & bool(model.languages)
                best, score = np.zeros(len(known), int), np.zeros(len(known))
                if model.languages:
                    chances = _softmax((_average_scores(part.column(text), model.table) + model.bias) / model.temperature)
                    best, score = chances.argmax(axis=1), np.where(known, chances.max(axis=1), 0.0)
                language = [model.languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(language, pa.string()), pa.array(score), pa.array(known & (score >= least_score))],
                    [*names, "lang_pred", "score", "accepted"])

    schema = docs.schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return marked.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fourth of them, marked ``held_out``, teaches nothing."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out"))
    model = train(docs.where(~F.col("held_out")).select("text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
