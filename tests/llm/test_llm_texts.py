"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import io
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recordflow.llm import domain_scores
from recordflow.llm.domain_scores import score_documents
from recordflow.llm.language_id import UNDETERMINED, identify, train
from recordflow.llm.packing import pack_documents
from recordflow.llm.repeats import remove_repeats
from recordflow.llm.shingle_join import keep_one_of_each_group, similar_groups
from recordflow.llm.token_files import TokenFile, read_tokens, write_file, write_tokens
from recordflow.llm.token_ids import TextEncoder
from recordflow.operators.lineage import save

SCHEMA = "doc_id bigint, text string, lang string, n_words string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(rng, n, prefix="w"):
    return [f"{prefix}{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows():
    """Copies, edited copies, shared passages, repeated words, blanks, nulls and one long text."""
    rng = random.Random(4)
    base, passage = _words(rng, 300), _words(rng, 60, "p")
    texts = [" ".join(base)] * 3 + [None, "", " \n\t ", "one", "One", "one two", "a " * 200, " ".join(_words(rng, 40_000))]
    for edits in range(1, 40):
        copy = list(base)
        for at in rng.sample(range(300), edits):
            copy[at] = f"x{rng.random()}"
        texts.append("  ".join(copy))
    texts += ["\n".join(_words(rng, 50) + passage + _words(rng, 20)) for _ in range(6)]
    return [(n, text, "en", "clash") for n, text in enumerate(texts)]


def _shingles(text, size):
    words = [w.lower() for w in (text or "").encode().split()]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def long_rows():
    """Versions of longer and longer texts, edited or cut at either end, all with a few passages in common."""
    rng, texts = random.Random(7), []
    passages = [_words(rng, 80, "p") for _ in range(4)]
    for length in (440, 520, 950, 1020, 1100, 2500):
        base = _words(rng, length) + sum(passages, [])
        for edits in (0, 0.01, 0.015, 0.02, 0.03, 0.04, 0.045, 0.05):
            copy = [f"x{rng.random()}" if rng.random() < edits else word for word in base]
            texts += [copy, copy[int(len(copy) * edits * 2):], copy[:int(len(copy) * (1 - edits * 3))]]
    return [(n, " ".join(text), "en", "clash") for n, text in enumerate(texts)]


@pytest.mark.parametrize("rows", ["odd_rows", "long_rows"])
@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, request, rows, size, percent):
    rows = request.getfixturevalue(rows)
    sets = {n: _shingles(text, size) for n, text, *_ in rows}
    root = {n: n for n in sets}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = defaultdict(list)
    for r in similar_groups(docs, size, percent).collect():
        assert r.n_shingles == len(sets[r.doc_id])
        groups[("none", r.doc_id) if r.group is None else r.group].append(r.doc_id)
    assert {n: min(own) for own in groups.values() for n in own} == {n: find(n) for n in sets}
    kept = keep_one_of_each_group(docs, size, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(n for n in sets if find(n) == n)


def test_repeats_equal_those_of_all_windows(spark, odd_rows):
    size, seen, words = 35, defaultdict(int), {n: (t or "").split() for n, t, *_ in odd_rows}
    for own in words.values():
        for i in range(len(own) - size + 1):
            seen[tuple(own[i:i + size])] += 1
    want = {}
    for n, own in words.items():
        gone = set()
        for i in range(len(own) - size + 1):
            if seen[tuple(own[i:i + size])] > 1:
                gone.update(range(i, i + size))
        want[n] = (len(own), len(gone), [w for i, w in enumerate(own) if i not in gone])
    rows = remove_repeats(spark.createDataFrame(odd_rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in rows} == want
    untouched = {n: text for n, text, *_ in odd_rows if not want[n][1]}
    assert {r.doc_id: r.text for r in rows if not r.n_removed} == untouched


def test_encoder_equals_the_tokenizer_on_odd_texts(tokenizer, monkeypatch):
    monkeypatch.setattr("recordflow.llm.token_ids.STEP", 400)
    monkeypatch.setattr("recordflow.llm.token_ids.KEPT_PIECES", 500)
    rng, whole = random.Random(1), Tokenizer.from_file(tokenizer)
    parts = [*" \n\t\r\x1c\x85\xa0　ab1!.é×ß'日𝔘\x00”", "<|endoftext|>", "'s", "\n\n", " don't", "\xa0\n\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)] + [None, ""]
    ids, first = TextEncoder(tokenizer).encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        assert ids[a:b].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def _ids(tokenizer, rows, end):
    whole = Tokenizer.from_file(tokenizer)
    return {n: [*whole.encode(text or "", add_special_tokens=False).ids, end] for n, text, *_ in rows}


def test_packed_pieces_make_up_all_documents(spark, odd_rows, tokenizer):
    want = _ids(tokenizer, odd_rows, 1)
    rows = pack_documents(spark.createDataFrame(odd_rows, SCHEMA).repartition(3), tokenizer).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.start, r.offset)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(docs[r.doc_id]) and r.doc_tokens == len(want[r.doc_id])
        docs[r.doc_id] += ids
        sequences[r.sequence_id].append((r.offset, len(ids)))
    assert docs == want
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(sum(n for _, n in own) < 2048 for own in sequences.values()) <= 1


def test_token_files_give_back_what_was_written(spark, odd_rows, tokenizer, tmp_path):
    want, before = _ids(tokenizer, odd_rows, 0), 0
    folder = f"file://{tmp_path}/tokens"
    write_tokens(spark.createDataFrame(odd_rows, SCHEMA).repartition(3), folder, tokenizer)
    rows = sorted(read_tokens(spark, folder).collect())
    assert [r.doc_id for r in rows] == sorted(want)
    for r in rows:
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (before, len(want[r.doc_id]), want[r.doc_id])
        before += r.n_tokens


def test_token_ids_that_do_not_fit_are_refused():
    ids = np.array([1, 65_536], np.uint32)
    with pytest.raises(ValueError, match="65536"):
        write_file(io.BytesIO(), [(1, ids)], 2)
    file = io.BytesIO()
    write_file(file, [(1, ids)], 4)
    assert TokenFile(file, file.tell()).ids(0).tolist() == ids.tolist()


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "ein", "ö"], "cc": ["eau", "é", "que", "ou"]}
    rows = [("".join(rng.choices(parts + [" "], k=rng.randrange(20, 200))), lang) for lang, parts in sounds.items() for _ in range(150)]
    model = train(spark.createDataFrame(rows[::2] + [(None, "aa"), ("kalo", None)], "text string, lang string"))
    tests = spark.createDataFrame([*rows[1::2], (None, "none"), ("12 !", "none"), ("", "none")], "text string, score string")
    found = identify(tests, model).collect()
    assert len(found) == len(rows) // 2 + 3
    of_text = {text: lang for text, lang in rows}
    right = [r.lang_pred == of_text[r.text] for r in found if r.text in of_text]
    assert np.mean(right) > 0.98
    assert [(r.lang_pred, r.score, r.accepted) for r in found if r.text not in of_text] == [(UNDETERMINED, 0.0, False)] * 3


def test_rare_languages_are_learned_beside_many_copies(spark):
    rng = random.Random(8)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "ein", "ö"], "cc": ["eau", "é", "que", "ou"]}

    def texts(lang, count):
        return [("".join(rng.choices(sounds[lang] + [" "], k=rng.randrange(50, 200))), lang) for _ in range(count)]

    rows = texts("aa", 60) * 50 + texts("bb", 2000) + texts("cc", 25)
    model = train(spark.createDataFrame(rows, "text string, lang string"), rows=120)
    assert model.languages == ["aa", "bb", "cc"]
    tests = [row for lang in sounds for row in texts(lang, 40)]
    found = identify(spark.createDataFrame(tests, "text string, want string"), model).collect()
    assert np.mean([r.lang_pred == r.want for r in found]) > 0.95


def test_scores_put_texts_like_the_target_first(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(_words(rng, 80, "ab"[n % 2])[:80 if n else 0])) for n in range(400)]
    target = spark.createDataFrame([(n,) for n in range(2, 200, 2)] + [(None,), (2,), (9999,)], "doc_id bigint")
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), target).collect()}
    assert len(found) == 400 and found[0].n_words == 0 and found[0].loss_difference is None
    others = range(200, 400)  # none of these is in the target
    like = [found[n].loss_difference for n in others if n % 2 == 0]
    unlike = [found[n].loss_difference for n in others if n % 2]
    assert np.mean([a < b for a in like for b in unlike]) > 0.95


def test_words_found_nowhere_else_tell_nothing_in_a_large_vocabulary(spark):
    rows = [(n, " ".join(f"{n}x{k}" for k in range(1000))) for n in range(300)]
    target = spark.createDataFrame([(n,) for n in range(0, 300, 3)], "doc_id bigint")
    found = score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), target).collect()
    assert len(found) == 300 and max(abs(r.loss_difference) for r in found) < 1e-9


def test_scores_take_off_all_copies_of_a_text(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 30))) for _ in range(40)]
    texts += [texts[0]] * 20 + [texts[1].upper()] * 5
    wanted = {0, 3, 5, 8, 13, 21, 34, 41, 42, 43, 61}
    words = [tuple(t.lower().split()) for t in texts]

    def loss(text, total, scale, others):
        alone, pairs = Counter(w for t in others for w in t), Counter(p for t in others for p in zip(t, t[1:]))
        chances = []
        for before, word in zip((None, *text), text):
            own = (alone[word] * scale + 1) / (total + 8)
            chances.append((pairs[before, word] * scale + 10 * own) / (alone[before] * scale + 10))
        return -np.mean(np.log(chances))

    found = score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(3),
                            spark.createDataFrame([(n,) for n in wanted], "doc_id bigint")).collect()
    assert sorted(r.doc_id for r in found) == [*range(len(texts))]
    for r in found:
        everything = [t for t in words if t != words[r.doc_id]]
        target = [t for n, t in enumerate(words) if n in wanted and t != words[r.doc_id]]
        total = sum(map(len, target))
        assert r.target_loss == pytest.approx(loss(words[r.doc_id], total, 1, target))
        assert r.background_loss == pytest.approx(loss(words[r.doc_id], total, total / sum(map(len, everything)), everything))


def test_rows_of_word_counts_grow_with_the_texts(spark, monkeypatch):
    """Scores don't depend on how hashes are cut into ranges, and a batch always deals to a few of them."""
    rng = random.Random(8)
    texts = [(n, " ".join(rng.choices(_words(rng, 300, "ab"[n % 2]), k=60))) for n in range(240)]
    docs, target = (spark.createDataFrame(rows, ddl) for rows, ddl in ((texts, "doc_id bigint, text string"), ([(n,) for n in range(0, 90, 3)], "doc_id bigint")))
    want = sorted(map(tuple, score_documents(docs, target).collect()))
    sent = []

    def counted(df):
        saved = save(df)
        sent.append(saved.count())
        return saved

    monkeypatch.setattr(domain_scores, "save", counted)
    monkeypatch.setattr(domain_scores, "MAX_RANGES", 3)
    monkeypatch.setattr(domain_scores, "BATCH_BYTES", 2000)
    size = sum(len(text) for _, text in texts)
    for levels in (1, 2, 3):
        sent.clear()
        monkeypatch.setattr(domain_scores, "BUCKET_BYTES", size // 3 ** levels + 1)
        got = sorted(map(tuple, score_documents(docs, target).collect()))
        assert len(sent) == levels - 1 and all(rows <= 3 * (size // 2000 + 1 + 3 * 3) for rows in sent)
        assert [r[:2] for r in got] == [r[:2] for r in want]
        assert np.allclose(np.array([r[2:] for r in got], float), np.array([r[2:] for r in want], float))


def test_empty_tables_give_empty_results(spark, tokenizer, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert similar_groups(none).isEmpty()
    assert keep_one_of_each_group(none).isEmpty()
    assert remove_repeats(none).isEmpty()
    assert pack_documents(none, tokenizer).isEmpty()
    assert identify(none, train(none)).isEmpty()
    assert score_documents(none, none).isEmpty()
    write_tokens(none, f"{tmp_path}/none", tokenizer)
    assert read_tokens(spark, f"{tmp_path}/none").isEmpty()
