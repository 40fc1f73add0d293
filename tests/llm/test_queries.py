"""Each query over a folder of tables against plain Python over the same rows, and the stages of the pipeline."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from recordflow.llm.domain_scores import document_domain_scores
from recordflow.llm.language_id import document_languages
from recordflow.llm.mixing import mixed_documents
from recordflow.llm.packing import packed_documents
from recordflow.llm.repeats import documents_without_repeats
from recordflow.llm.shingle_join import similar_documents
from recordflow.llm.token_files import token_file_contents
from recordflow.llm.vector_links import near_duplicate_vectors
from recordflow.llm.vector_search import nearest_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# the sample tables, and where there is one a small copy with nulls and repeated rows
@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    return [(r.vec_id, r.label, r.embedding if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding) else None) for r in rows]


@pytest.fixture(scope="module")
def token_ids(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs}


def _components(nodes, links):
    """The smallest node that links lead to, for each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def _sets(docs, size):
    """Distinct runs of ``size`` words of each document, in lower case."""
    sets = {}
    for r in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(r.text or "")]
        sets[r.doc_id] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    return sets


def _alike(sets, percent):
    """All pairs of documents whose sets are alike."""
    having, both = defaultdict(list), Counter()
    for n, found in sets.items():
        for shingle in found:
            both.update((other, n) for other in having[shingle])
            having[shingle].append(n)
    return [(a, b) for (a, b), n in both.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_similar_documents(spark, folder, docs):
    sets = _sets(docs, 3)
    want = _components(sets, _alike(sets, 90))
    got = similar_documents(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted((n, len(s), want[n]) for n, s in sets.items())


def test_document_languages(spark, tables_dir):
    # a table with enough texts to learn from
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").collect()
    got = {r.doc_id: r for r in document_languages(spark, tables_dir).collect()}
    assert len(got) == len(docs)
    right = []
    for r in docs:
        found = got[r.doc_id]
        assert found.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= found.score <= 1
        if not any(c.isalpha() for c in r.text or ""):
            assert found.lang_pred == "und"
        elif found.held_out and r.lang:
            right.append(found.lang_pred == r.lang)
    assert np.mean(right) > 0.97


def test_packed_documents(spark, folder, token_ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in token_ids.items():
        ids, at = [*ids, 1], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), _crc(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_token_file_contents(spark, folder, token_ids):
    want, start = [], 0
    for doc_id, ids in sorted(token_ids.items()):
        want.append((doc_id, start, len(ids) + 1, _crc([*ids, 0])))
        start += len(ids) + 1
    assert sorted(map(tuple, token_file_contents(spark, folder).collect())) == want


def test_near_duplicate_vectors(spark, folder, vectors):
    usable = [(n, label, np.array(v, float)) for n, label, v in vectors if v and label is not None and any(v)]
    links = [(a, b) for i, (a, la, x) in enumerate(usable) for b, lb, y in usable[:i]
             if la == lb and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93]
    partners, component = Counter(n for pair in links for n in pair), _components([n for n, *_ in vectors], links)
    got = near_duplicate_vectors(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == [(n, partners[n], component[n], component[n] == n) for n, *_ in vectors]


def test_documents_without_repeats(spark, folder, docs):
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs}
    windows = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = []
    for doc_id, found in words.items():
        gone = {i + k for i in range(len(found) - 34) if windows[tuple(found[i:i + 35])] > 1 for k in range(35)}
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        want.append((doc_id, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, documents_without_repeats(spark, folder).collect())) == sorted(want)


def test_mixed_documents(spark, folder, docs):
    sizes, source = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs}, {r.doc_id: r.source for r in docs}
    totals, taken, targets = Counter(), Counter(), {}
    for doc_id, size in sizes.items():
        totals[source[doc_id]] += size
    got = mixed_documents(spark, folder).collect()
    assert sorted((r.doc_id, r["size"], r.source_size) for r in got) == sorted((n, s, totals[source[n]]) for n, s in sizes.items())
    for r in got:
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    longest = max(sizes.values())
    assert all(abs(taken[s] - targets[s]) <= 2 * longest for s in totals)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_nearest_vectors(spark, folder, vectors):
    whole = [(n, np.floor(np.array(v, float) * 256).astype(int)) for n, _, v in vectors if v is not None]
    want = []
    for n, query in whole:
        if n % 50 == 0:
            scores = sorted((-int(query @ v), other) for other, v in whole if other != n)[:5]
            want += [(n, rank, other, -score) for rank, (score, other) in enumerate(scores, 1)]
    got = nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_domain_scores_of_all_documents(spark, folder, docs):
    got = {r.doc_id: r for r in document_domain_scores(spark, folder).collect()}
    assert {n: r.n_words for n, r in got.items()} == {r.doc_id: len(WORD.findall(r.text or "")) for r in docs}
    assert all((r.loss_difference is None) == (r.n_words == 0) for r in got.values())


def test_pipeline_stages(spark, folder, docs):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, table, folder)
    assert known.columns == table.columns and 0.8 * len(docs) < known.count() <= len(docs)

    kept = {r.doc_id for r in stages["near duplicates"](spark, table, folder).collect()}
    sets = _sets(docs, 5)
    component = _components(sets, _alike(sets, 80))
    assert Counter(component[n] for n in kept) == Counter(set(component.values()))

    left = stages["repeated passages"](spark, table, folder)
    windows = Counter(tuple(w[i:i + 35]) for w in (WORD.findall(r.text or "") for r in left.collect()) for i in range(len(w) - 34))
    assert left.columns == table.columns and left.where("n_chars != length(text)").isEmpty()
    assert windows and sum(n > 1 for n in windows.values()) < len(windows) / 100  # new ones can only form where passages were cut out
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), folder).isEmpty()


def test_pipeline_packs_what_the_stages_keep(spark, folder, docs):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= {r.doc_id for r in docs}
    assert packed.count() > 0
