"""Joining documents whose sets of word shingles are alike.

Two sets with a Jaccard similarity of at least ``t`` differ in few shingles.  In
one fixed order of all shingles, rare ones first, they therefore share something
within a short prefix of each.  Rare shingles of the prefix are indexed one by
one; frequent ones, which many documents share by chance, only in combinations
of two neighbours, for which the prefix is extended.  With ``a`` shingles of x
missing in y and ``b`` the other way round, ``2a + b <= 2(1-t)|x|``; a missing
shingle breaks up to two combinations and an extra one breaks one, so a prefix
with one combination more than that keeps a common one.  Long texts share rare
shingles by chance too, so their sets are indexed by combinations throughout.

Most signatures belong to one set alone.  A first pass finds those that several
have, from short hashes in packed arrays; only these become rows of the index.

Documents with equal sets count as one.  The members of an index entry are not
compared pair by pair: each is compared with the entry's simplest member, and
what that links is joined first.  Only then are members that are still apart
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.value_buckets import VALUES_DDL, dealt, marked, shared_values
from recordflow.llm.word_hashes import hashed_words, mixed, text_slices, window_hashes
from recordflow.operators.graph import connected_components
from recordflow.operators.lineage import save

#: 64-bit words of the sketch that goes with every index entry.
WORDS = 4
#: Counters of the table that tells rare shingles from frequent ones, and the rows it is summed in.
COUNTERS, SLICES = 1 << 20, 64
#: Bits that tell most documents whose texts are compared from the others.
WANTED_BITS = 1 << 24
#: Signatures before each one that tell whether two sets have met already.
EARLIER = 8
#: Signatures that are looked up at once, and in one bucket.
BATCH_SIGNATURES = 1 << 20


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the text each one is of.  A shorter text is one shingle."""
    words, first = hashed_words(texts, fold_case=True)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    kept = np.repeat(first[1:], counts) - np.arange(len(words)) >= size
    hashes = [window_hashes(words, size)[np.flatnonzero(kept)]]
    owners = [owner]
    for short in range(1, size):
        own = np.flatnonzero(counts == short)
        hashes.append(window_hashes(words, short)[first[own]] if len(own) else np.zeros(0, np.uint64))
        owners.append(own)
    return np.concatenate(hashes), np.concatenate(owners)


def _counted(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall on each counter, a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_slices(batch, 0):
                hashes, _ = _shingles(part.column(0), size)
                counts += np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        if counts.any():
            # All lowest bytes first: the others are nearly all zero and compress well.
            rows = [np.ascontiguousarray(c.view(np.uint8).reshape(-1, 8).T).tobytes() for c in np.split(counts, SLICES)]
            yield pa.RecordBatch.from_pydict({"slice": np.arange(SLICES), "counts": rows})

    def add(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // SLICES, np.int64)
        for table in tables:
            for row in table.column("counts").to_pylist():
                total += np.ascontiguousarray(np.frombuffer(row, np.uint8).reshape(8, -1).T).view(np.int64).ravel()
        yield pa.RecordBatch.from_pydict({"slice": [key[0].as_py()], "counts": [total.tobytes()]})

    ddl = "slice bigint, counts binary"
    rows = docs.mapInArrow(count, ddl).groupBy("slice").applyInArrow(add, ddl).collect()
    counts = np.zeros(COUNTERS, np.int64)
    for row in rows:
        counts[row["slice"] * (COUNTERS // SLICES):][:COUNTERS // SLICES] = np.frombuffer(row["counts"], np.int64)
    return counts


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """0 for counters within what chance puts there, else how often that doubles."""
    usual = counts.mean()
    return np.ceil(np.log2(np.maximum((counts + 1) / (usual + 4 * np.sqrt(usual) + 3), 1))).astype(np.uint64)


def _sets(texts: pa.Array, size: int, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in the common order, and where each text's begin."""
    hashes, owner = _shingles(texts, size)
    ranked = classes[(hashes >> np.uint64(44)).astype(np.int64)] << np.uint64(58) | hashes >> np.uint64(6)
    order = np.lexsort((ranked, owner))
    ranked, owner = ranked[order], owner[order]
    new = np.ones(len(ranked), bool)
    new[1:] = (np.diff(ranked) != 0) | (np.diff(owner) != 0)
    return ranked[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _fingerprints(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set, the same whatever the text around it; 0 for empty ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)), dtype=np.uint64)])
    return mixed(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _least_long(percent: int) -> int:
    """Size from which on the sketches of unlike sets hardly differ by more than those of alike sets may."""
    return WORDS * 64 * (100 + percent) // (5 * max(100 - percent, 1))


def signatures(shingles: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What each set is indexed by, and where each set's signatures begin.

    Also, for each set, the number of signatures in front that combine shingles
    because the set is long, and its number of rare shingles.  Long sets that may
    be like a shorter one have the signatures of both kinds.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(shingles)) - first[owner]
    rare = np.bincount(owner[shingles >> np.uint64(58) == 0], minlength=len(sizes))
    missing = sizes - (percent * sizes + 99) // 100
    least = _least_long(percent)
    combined = np.where(sizes >= least, np.minimum(2 * (100 - percent) * sizes // 100 + 1, sizes - 1), 0)
    short = percent * sizes < 100 * least
    singles = np.where(short, np.minimum(rare, missing + 1), 0)
    pairs = np.where(rare > missing, 0, 2 * (100 - percent) * sizes // 100 - 2 * rare + 1)
    pairs = np.where(short, np.clip(pairs, 0, np.maximum(sizes - rare - 1, 0)), 0)
    of_one = place < singles[owner]
    of_two = (place >= rare[owner]) & (place < (rare + pairs)[owner])
    in_front = place < combined[owner]
    both = mixed(shingles) + np.append(shingles[1:], np.uint64(0))
    # plus one, so that no set has the same signature twice
    values = np.concatenate([both[in_front] + np.uint64(1), np.where(of_two, both, shingles)[of_one | of_two]])
    order = np.argsort(np.concatenate([owner[in_front], owner[of_one | of_two]]), kind="stable")
    return mixed(values[order]).view(np.int64), np.concatenate([[0], np.cumsum(combined + singles + pairs)]), combined, rare


def _sketches(shingles: np.ndarray, first: np.ndarray, words: np.ndarray) -> pa.Array:
    """For each set the bits that an odd number of its shingles fall on, as an array of that many 64-bit words.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    begins = np.concatenate([np.zeros(1, np.int64), np.cumsum(words)])
    owner = np.repeat(np.arange(len(words)), np.diff(first))
    place = begins[owner] * 64 + ((shingles >> np.uint64(20)).astype(np.int64) % (words * 64)[owner])
    bits = np.bincount(place, minlength=begins[-1] * 64).astype(np.uint8) & 1
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(np.packbits(bits).view(np.int64)))


def _outline_words(sizes: np.ndarray) -> np.ndarray:
    """Words of a sketch with at least a bit for each shingle: a power of two, so that longer ones fold onto shorter."""
    return 1 << np.ceil(np.log2(np.maximum(sizes / 64, WORDS))).astype(np.int64)


def _indexed(docs: DataFrame, size: int, percent: int, classes: np.ndarray) -> DataFrame:
    """``doc_id, text_id, set_id, n_shingles, n_combined, n_rare, sketch, outline, signatures`` of ``docs(text, doc_id, text_id)``.

    Of rows with equal sets in one task, only the first has signatures.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in text_slices(batch, 0):
                shingles, first = _sets(part.column(0), size, classes)
                values, ends, combined, rare = signatures(shingles, first, percent)
                sizes, set_ids = np.diff(first), _fingerprints(shingles, first)
                new = np.array([i not in seen and not seen.add(i) for i in set_ids.tolist()])
                values = values[np.repeat(new, np.diff(ends))]
                ends = np.concatenate([[0], np.cumsum(np.diff(ends) * new)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(1), "text_id": part.column(2), "set_id": set_ids,
                    "n_shingles": sizes, "n_combined": combined, "n_rare": rare,
                    "sketch": _sketches(shingles, first, np.full(len(sizes), WORDS)),
                    "outline": _sketches(shingles, first, _outline_words(sizes)),
                    "signatures": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                })

    return docs.mapInArrow(
        index, "doc_id bigint, text_id bigint, set_id bigint, n_shingles bigint, n_combined bigint, n_rare bigint, "
        "sketch array<bigint>, outline array<bigint>, signatures array<bigint>")


def _shared_entries(rows: DataFrame) -> DataFrame:
    """``signature, entry`` for all signatures of `_indexed` rows that more than one set has.

    A few that only one set has may be among them.
    """
    total = rows.agg(F.sum(F.size("signatures"))).first()[0] or 0
    parts = total // BATCH_SIGNATURES + 1
    sets = rows.where(F.size("signatures") > 0).select(
        F.pmod(F.xxhash64("set_id"), F.lit(parts)).alias("_batch"), "set_id", "n_shingles", "n_combined", "n_rare", "signatures")

    def read(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct sets with their signatures in a row, and the bucket and short hash of each."""
        _, one = np.unique(table.column("set_id").to_numpy(), return_index=True)
        table = table.take(pa.array(one))
        values = table.column("signatures").combine_chunks().flatten().to_numpy().view(np.uint64)
        return table, values, ((values >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), (values & np.uint64((1 << 31) - 1)).astype(np.uint32)

    def probe(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, _, buckets, short = read(table)
        return dealt(key[0].as_py(), buckets, short << np.uint32(1), 1)

    def entries(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        table, values, buckets, short = read(table)
        found = np.flatnonzero(marked(answers, buckets, short, np.uint32))
        counts = table.column("signatures").combine_chunks().value_lengths().to_numpy()
        first = np.cumsum(counts) - counts
        owner = np.searchsorted(first, found, "right") - 1
        set_ids, sizes, combined, rare = (table.column(c).to_numpy()[owner] for c in ("set_id", "n_shingles", "n_combined", "n_rare"))
        at = found - first[owner]
        skipped = np.minimum(np.maximum(at - combined, 0), rare)
        return pa.table({"signature": values[found].view(np.int64), "place": (skipped << 32) + sizes, "set_id": set_ids, "at": pa.array(at, pa.int32())})

    answers = shared_values(sets.groupBy("_batch").applyInArrow(probe, VALUES_DDL), np.uint32, 1, 1)
    found = sets.groupBy("_batch").cogroup(answers.groupBy("_batch")).applyInArrow(entries, "signature bigint, place bigint, set_id bigint, at int")
    return found.select("signature", F.struct("place", "set_id", "at").alias("entry"))


def _front(entry: str) -> tuple[F.Column, F.Column]:
    """Of an index entry, the shingles in front that its set shares with no other here, and the set's size."""
    place = F.col(f"{entry}.place")
    return F.shiftright(place, 32), place.bitwiseAND(F.lit((1 << 32) - 1))


def _merged(shared: DataFrame) -> DataFrame:
    """Index entries ``signature, entry, hub`` with those that have the same members made one.

    All signatures within a passage that documents share have the same members
    and would propose the same pairs.  Each member keeps its foremost place: that
    of the first shingle two members share, which :func:`_within_reach` asks for.
    """
    members = shared.groupBy("signature").agg(*(F.bit_xor(F.xxhash64(F.lit(k), "entry.set_id")).alias(f"_{k}") for k in range(2)))
    same = shared.join(members, "signature").groupBy("_0", "_1", F.col("hub.set_id").alias("_hub"), F.col("entry.set_id").alias("_entry"))
    least = same.agg(F.min("entry.place").alias("_place"), F.min("hub.place").alias("_hub_place"), F.min("entry.at").alias("_at"))
    return least.select(
        F.xxhash64("_0", "_1", "_hub").alias("signature"),
        F.struct(F.col("_place").alias("place"), F.col("_entry").alias("set_id"), F.col("_at").alias("at")).alias("entry"),
        F.struct(F.col("_hub_place").alias("place"), F.col("_hub").alias("set_id")).alias("hub"))


def _within_reach(percent: int, a: str, b: str) -> F.Column:
    """Whether the sets of two index entries may be alike, by their sizes and what each has in front."""
    (skipped, n), (other_skipped, m) = _front(a), _front(b)
    return F.least(n - skipped, m - other_skipped) * (100 + percent) >= (n + m) * percent


def _with_earlier(members: DataFrame) -> DataFrame:
    """``members`` with ``earlier``, the few signatures that come before this one in the same set.

    Signatures that two sets share come in the same order in both.  Two sets that
    share an earlier one too have met there, so they need not be paired again.
    """
    before = Window.partitionBy("entry.set_id").orderBy("entry.at", "signature").rowsBetween(-EARLIER, -1)
    return members.withColumn("earlier", F.collect_list("signature").over(before))


def _may_differ_in(percent: int, differing: F.Column, n: F.Column, m: F.Column) -> F.Column:
    """Whether two sets of ``n`` and ``m`` shingles may be alike if at least ``differing`` are in one of them only."""
    return differing * (100 + percent) <= (n + m) * (100 - percent)


def _sketch_distance(a: str, b: str) -> F.Column:
    """Bits in which the sketches of two index entries differ."""
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(WORDS)), F.lit(0))


def _outline_distance(a: str, b: str) -> F.Column:
    """Bits in which two outlines differ, the longer one folded in half where their lengths differ.

    Sets whose outlines differ by more than one doubling are too unlike in size to be alike.
    """
    length = F.least(F.size(a), F.size(b))

    def word(outline: str, k: F.Column) -> F.Column:
        return F.get(outline, k).bitwiseXOR(F.coalesce(F.get(outline, k + length), F.lit(0).cast("bigint")))

    return F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0), lambda n, k: n + F.bit_count(word(a, k).bitwiseXOR(word(b, k))))


def _likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without nearly all rows whose ``doc_id, text_id`` are not in ``wanted``, told by a bitmap of fixed size."""
    bit = F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(WANTED_BITS))
    bits = wanted.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return docs.join(F.broadcast(bits), (F.bitmap_bucket_number(bit) == F.col("_part")) & is_set, "left_semi")


def _alike(pairs: DataFrame, docs: DataFrame, samples: DataFrame, size: int, percent: int, classes: np.ndarray) -> DataFrame:
    """Those of the pairs ``src, dst`` of set ids whose sets are alike, by comparing the whole sets."""
    first, second = (samples.select(F.col("set_id").alias(end), F.struct("outline", "n").alias(name)) for end, name in (("src", "_a"), ("dst", "_b")))
    near = _may_differ_in(percent, _outline_distance("_a.outline", "_b.outline"), F.col("_a.n"), F.col("_b.n"))
    pairs = save(pairs.join(first, "src").join(second, "dst").where(near).select("src", "dst"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal rows have come to one task
        for batch in batches:
            for part in text_slices(batch, 0):
                new = [n for n, i in enumerate(part.column(1).to_pylist()) if i not in seen and not seen.add(i)]
                part = part.take(pa.array(new, pa.int64()))
                shingles, first = _sets(part.column(0), size, classes)
                rows = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({"set_id": part.column(1), "shingles": pa.array(rows, pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["src", "dst"]).filter(pa.array(found, pa.bool_()))

    wanted = pairs.select(F.col("src").alias("set_id")).union(pairs.select("dst")).distinct().join(samples.select("set_id", "sample"), "set_id")
    # Saved, so that its size is known before texts are shuffled for the join: a small table needs no shuffle.
    wanted = save(wanted.select("set_id", "sample.*"))
    few = _likely_among(docs, wanted)
    wanted = wanted.withColumnsRenamed({"doc_id": "_doc_id", "text_id": "_text_id"})
    texts = few.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_id") == F.col("_text_id")))
    found = save(texts.select("text", "set_id").mapInArrow(sets, "set_id bigint, shingles binary"))
    first = found.withColumnsRenamed({"set_id": "src", "shingles": "_a"})
    second = found.withColumnsRenamed({"set_id": "dst", "shingles": "_b"})
    return pairs.join(first, "src").join(second, "dst").select("src", "dst", "_a", "_b").mapInArrow(compare, "src bigint, dst bigint")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_id, n_shingles, group`` of every row of ``docs(doc_id, text)``.

    A text's set are its distinct runs of ``size`` words, with A-Z in lower
    case; a text with fewer words is one run.  Two rows link when the Jaccard
    similarity of their sets is at least ``percent`` (70 or more) in a hundred.
    ``group`` is the same for all rows that links connect, directly or not.  It
    is null for texts without words and null texts, which link with nothing.
    ``text_id`` is a hash of the text.  Repeated rows and repeated or null ids
    come back row by row, grouped by their texts alone.  Further columns are
    ignored; an empty table gives no rows.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    docs = docs.select("text", "doc_id", F.xxhash64("text").alias("text_id"))
    classes = frequency_classes(_counted(docs.select("text"), size))
    rows = save(_indexed(docs, size, percent, classes))
    full = rows.where("n_shingles > 0")
    samples = full.groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_id")).alias("sample"), F.first("sketch").alias("sketch"), F.first("outline").alias("outline"),
        F.first("n_shingles").alias("n"))

    entries = save(_shared_entries(rows))
    hubs = entries.groupBy("signature").agg(F.min("entry").alias("hub"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    shared = save(entries.join(hubs.drop("_n"), "signature").where("entry.set_id != hub.set_id").distinct())
    shared = save(_merged(shared))

    def pairs(a: str, b: str, of: DataFrame) -> DataFrame:
        return of.select(F.least(f"{a}.set_id", f"{b}.set_id").alias("src"), F.greatest(f"{a}.set_id", f"{b}.set_id").alias("dst")).distinct()

    to_hubs = save(pairs("entry", "hub", shared.where(_within_reach(percent, "entry", "hub"))))
    links = save(_alike(to_hubs, docs, samples, size, percent, classes))

    joined = save(connected_components(links))
    placed = samples.select("set_id", "sketch").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        F.col("set_id").alias("_entry"), "sketch", F.coalesce("component", "set_id").alias("group"))
    of_hub = joined.select(F.col("node").alias("_hub"), F.col("component").alias("_hub_group"))
    members = save(_with_earlier(shared.join(placed, F.col("entry.set_id") == F.col("_entry")).join(
        of_hub, F.col("hub.set_id") == F.col("_hub"), "left"
    ).select("signature", "entry", "sketch", "group", (F.col("group") != F.coalesce("_hub_group", "hub.set_id")).alias("apart"))))
    apart = members.where("apart").select(
        "signature", F.col("entry").alias("other"), F.col("sketch").alias("other_sketch"), F.col("group").alias("other_group"),
        F.col("earlier").alias("other_earlier"))
    first_meeting = (~F.col("apart") | (F.col("entry.set_id") < F.col("other.set_id"))) & ~F.arrays_overlap("earlier", "other_earlier")
    near = _may_differ_in(percent, _sketch_distance("sketch", "other_sketch"), _front("entry")[1], _front("other")[1])
    rest = apart.join(members, (apart.signature == members.signature) & (F.col("group") != F.col("other_group"))
                      & _within_reach(percent, "entry", "other") & near & first_meeting)
    rest = save(pairs("entry", "other", rest).join(to_hubs, ["src", "dst"], "left_anti"))
    links = links.unionByName(_alike(rest, docs, samples, size, percent, classes))

    groups = save(connected_components(links)).select(F.col("node").alias("set_id"), F.col("component").alias("_group"))
    return rows.select("doc_id", "text_id", "set_id", "n_shingles").join(groups, "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("_group", "set_id")).alias("group"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of :func:`similar_groups`: that with the smallest id, null last.

    Rows without words all stay.
    """
    found = save(similar_groups(docs, size, percent))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    first = found.where("group is not null").groupBy("group").agg(F.min(order).alias("_first")).select("_first.*")
    # Equal keys without nulls for both steps, so that texts are shuffled once.
    name = {"_unnamed": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", F.lit(0))}
    first = first.select(*[c.alias(k) for k, c in name.items()], F.col("text_id").alias("_text"))
    blank = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    named = docs.where(~blank).withColumns(name | {"_text": F.xxhash64("text")})
    kept = named.dropDuplicates(first.columns).join(first, first.columns, "left_semi")
    return kept.select(docs.columns).unionByName(docs.where(blank))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document's set of 3-word runs, and the smallest id among the documents it links with."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = save(similar_groups(docs, size=3, percent=90))
    # Saved, so that both sides of the join have an exchange of their own and a large group can be split.
    smallest = save(found.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("_first")))
    return found.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("_first", "doc_id").alias("component_id"))
