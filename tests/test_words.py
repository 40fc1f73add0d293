import glob
import os

from conftest import line_table

from recordflow.plans import words


def _prose(spark):
    rows = [
        ("t/a.txt", 0, "Red fox, red fox."),
        ("t/a.txt", 18, ""),
        ("t/a.txt", 19, "..."),
        ("t/b.txt", 0, " note: fox;"),
        # odd rows: a tab-glued word, decomposed and composed accents, a ligature, all caps
        ("t/b.txt", 12, "tab\tword RED \ufb01ne"),
        ("t/b.txt", 30, "caf\u00e9 cafe\u0301 Caf\u00e9"),
    ]
    return line_table(spark, rows)


def test_word_count_fixture(spark):
    got = dict(words.word_counts(_prose(spark)).collect())
    assert got["" ] == 4
    assert got["Red"] == 1 and got["red"] == 1 and got["fox"] == 2 and got["fox;"] == 1
    assert got["note"] == 1 and got["tab\tword"] == 1 and got["RED"] == 1
    assert got["caf\u00e9"] == 1 and got["cafe\u0301"] == 1
    assert sum(got.values()) == 16


def test_word_count_no_empty_drops_only_the_empty_word(spark):
    full = dict(words.word_counts(_prose(spark)).collect())
    no_empty = dict(words.word_counts(_prose(spark), keep_empty=False).collect())
    del full[""]
    assert full == no_empty


def test_folded_counts_merge_case_forms_and_ligature(spark):
    got = dict(words.folded_word_counts(_prose(spark)).collect())
    assert got["caf\u00e9"] == 3
    assert got["red"] == 3
    assert got["fine"] == 1
    assert "" not in got


def test_by_file_sums_to_total_and_document_frequency(spark):
    df = _prose(spark)
    by_file = words.word_counts_by_file(df).collect()
    total = {}
    for r in by_file:
        total[r.word] = total.get(r.word, 0) + r.n
    assert total == dict(words.word_counts(df).collect())
    dfreq = {r.word: (r.files, r.n) for r in words.document_frequency(df).collect()}
    assert dfreq["fox"] == (1, 2)
    assert dfreq[""] == (2, 4)
    assert all(f <= n for f, n in dfreq.values())


def test_token_positions_are_gapless(spark):
    rows = words.token_positions(_prose(spark)).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault((r.file, r.byte_offset), []).append((r.position, r.token))
    assert sorted(by_line[("t/a.txt", 0)]) == [(0, "Red"), (1, "fox"), (2, ""), (3, "red"),
                                               (4, "fox")]
    assert ("t/a.txt", 19) not in by_line
    for toks in by_line.values():
        assert sorted(p for p, _ in toks) == list(range(len(toks)))


def test_top_words_and_vocabulary_estimate(spark):
    df = _prose(spark)
    top = words.top_words(df, 2).collect()
    assert [r.word for r in top] == ["", "fox"]
    est = {r.file: r.words_est for r in words.distinct_words_per_file(df).collect()}
    exact_a = len({"Red", "fox", "", "red"})
    assert abs(est["t/a.txt"] - exact_a) <= 0.05 * exact_a


def test_word_count_job_writes_sorted_text_and_replaces_output(spark, scratch):
    src = os.path.join(scratch, "prose")
    _prose(spark).write.parquet(src)
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    stale = os.path.join(out, "stale.txt")
    with open(stale, "w") as fh:
        fh.write("old\n")
    words.run_word_count(spark, src, out)
    assert not os.path.exists(stale)
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    lines = text.decode("utf-8").split("\n")[:-1]
    assert lines[0] == "\t4"
    keys = [ln.rsplit("\t", 1)[0].encode("utf-8") for ln in lines]
    assert keys == sorted(keys)


def test_line_numbers_match_offset_order(spark, tables_dir):
    got = words.line_numbers(spark, tables_dir).collect()
    per_file = {}
    for r in got:
        per_file.setdefault(r.file, []).append(r.line_no)
    for nums in per_file.values():
        assert sorted(nums) == list(range(len(nums)))
