"""Keywords of files against plain loops, on texts made up for the test."""

import math
import unicodedata
from collections import Counter

import pytest
from conftest import line_table

from recordflow.plans.keywords import keywords

TEXTS = {
    "a": ["The CAFÉ, the café; ﬁne! ́mark", "", "ΟΔΟΣ ΟΔΟΣ'Α １２ 12 x_y", "two two once"],
    "b": ["the\tTHE 12 ,.; once shared"],
    "c": ["the " * 40 + "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w11 shared"],
    "d": ["the"], "e": [""], "f": ["the two b"], "g": ["two"], "h": ["..."], "i": ["3"],
}


def _words(line):
    folded = unicodedata.normalize("NFKC", line).lower()
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in folded).split()


@pytest.mark.parametrize("k", [1, 3, 10])
def test_equals_plain_loops(spark, k):
    counts = {file: Counter(w for line in lines for w in _words(line)) for file, lines in TEXTS.items()}
    files = Counter(w for words in counts.values() for w in words)
    want = {}
    for file, words in counts.items():
        scores = {w: n * math.log(len(TEXTS) / files[w]) for w, n in words.items()}
        want |= {(file, w): (words[w], files[w], pytest.approx(s)) for w, s in scores.items()
                 if s > 0 and sum(other > s * (1 + 1e-9) for other in scores.values()) < k}
    rows = [(file, n, line) for file, lines in TEXTS.items() for n, line in enumerate(lines)]
    got = keywords(line_table(spark, rows), k).collect()
    assert len(got) == len(want) and {(r.file, r.word): (r.n, r.files, r.score) for r in got} == want


def test_scores_equal_but_for_rounding_are_tied(spark):
    """Twice log(9 / 3) is once log(9 / 1)."""
    rows = [("a", 0, "x x y")] + [(f, 0, "x") for f in "bc"] + [(f, 0, "z") for f in "defghi"]
    assert {r.word for r in keywords(line_table(spark, rows), 1).where("file = 'a'").collect()} == {"x", "y"}


def test_word_of_every_file_is_left_out(spark):
    assert keywords(line_table(spark, [("a", 0, "Word"), ("b", 0, "word")])).isEmpty()
