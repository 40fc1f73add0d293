"""Spelling variants against brute force, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from recordflow.llm.spelling import near_words, spelling_forms, vocabulary


def _edits(word, letters):
    """All texts that differ from ``word`` by one character."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))) for _ in range(400)}
    words |= {"x" * n for n in range(6, 14)} | {"y" * 3000 + "a", "y" * 3000 + "b", "ab" * 1500, "ab" * 1499 + "b", "a", "b", "ab"}
    return {w: rng.choice([5, 5, 6, 25, 30, 30, 150, 800, 10**10]) for w in sorted(words)}


def test_forms_equal_brute_force(spark, counts):
    near = {w: [v for v in _edits(w, "abéxy") if v in counts] for w in counts}
    form = {w: min(((-counts[v], v) for v in near[w]), default=(0, None)) for w in counts}
    form = {w: v if -n >= 5 * counts[w] else None for w, (n, v) in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    words = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n bigint, form string")
    got = [tuple(r) for r in spelling_forms(words).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {(r.word, r.near) for r in near_words(words.select("word", "n")).collect()} == {(w, v) for w in near for v in near[w]}
    assert any(form.get(form[w]) for w in counts)
    assert spelling_forms(words.limit(0)).isEmpty()


def test_vocabulary_counts_whole_runs_of_letters(spark):
    texts = [None, "", "12 -", "Straße STRASSE1strasse", "Àbcdef àbcdef abcde", "abcdefg " * 20_000] * 2
    want = Counter()
    for text in texts:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) >= 6)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n bigint")
    assert dict(vocabulary(docs, 6, 1).collect()) == want
    assert dict(vocabulary(docs, 6, 3).collect()) == {w: n for w, n in want.items() if n >= 3}
    assert vocabulary(docs.limit(0)).isEmpty()
