import glob
import os

from conftest import byte_lines

from recordflow.plans import postings

HEADER = ",".join(f"h{i}" for i in range(16))


def _line(salary, year):
    return ",".join(["1", "title", "co", "city", "", "ind", "50人", "A", "本科", "全职", "t", "b", ""]
                    + [salary, year, "desc"])


FIXTURE = [
    ("8k-10k", "1-3年"),
    ('"15k-25k"', '"3-5年"'),
    ("12K-20K", "3-5年"),
    ("15k-30k", "3-5年"),
    ("30k-50k", "10年以上"),
    ("9k-12k", "5-10年"),
    ("面议", "不限"),
    ("20k-30k", "6个月"),
    ("25k以上", "不限"),
]


def _postings(spark, extra=()):
    rows = [("jobs/a.csv", 0, HEADER.encode("gbk"))]
    off = 100
    for salary, year in FIXTURE:
        rows.append(("jobs/a.csv", off, _line(salary, year).encode("gbk")))
        off += 100
    rows.extend(extra)
    return byte_lines(spark, rows)


def test_salary_levels_default(spark):
    got = [(r.work_year, r.salary, r.position)
           for r in postings.salary_levels_of(_postings(spark)).orderBy("position").collect()]
    assert got == [("3-5年", 12, 0), ("3-5年", 15, 1), ("10年以上", 30, 2)]


def test_salary_levels_carry(spark):
    got = [(r.work_year, r.salary)
           for r in postings.salary_levels_carry_of(_postings(spark)).orderBy("position").collect()]
    assert got == [("不限", 30), ("5-10年", 30), ("3-5年", 12), ("3-5年", 15), ("10年以上", 30),
                   ("1-3年", 0)]


def test_rejects_reasons_and_quoted_comma_shift(spark):
    # the quoted benefit holds a comma, which shifts the salary out of field 13
    shifted = ",".join(["2", "t", "c", "city", "", "i", "s", "A", "e", "j", "t", '"a,b"', "",
                        "15k-20k", "3-5年", "d"])
    extra = [
        ("jobs/a.csv", 5000, shifted.encode("gbk")),
        ("jobs/a.csv", 5100, b"short,row"),
        ("jobs/b.csv", 0, HEADER.encode("gbk")),
        # made up for the test: a line ending in a truncated GBK character
        ("jobs/b.csv", 50, _line("13k-20k", "3-5年").encode("gbk") + b"\xc4"),
    ]
    df = _postings(spark, extra)
    got = {r.byte_offset: r.reason for r in postings.rejects(df).collect()}
    assert got == {100: "below_minimum", 600: "below_minimum", 700: "no_leading_digit",
                   800: "months_experience", 900: "unparsable_salary", 5000: "no_leading_digit",
                   5100: "too_few_fields"}
    clean = {(r.file, r.byte_offset): r.clean for r in postings.decoded_lines(df).collect()}
    assert clean[("jobs/b.csv", 50)] is False
    assert clean[("jobs/a.csv", 200)] is True


def test_lower_bound_examples(spark):
    texts = ["15k-25k", "12K-20K", "8000-16000元", "25k以上", "8.5k-16k", " 8k-16k", "面议",
             "１5k-20k", "12k-24k·14薪"]
    rows = [("j", 0, HEADER.encode("gbk"))] + [
        ("j", 10 * (i + 1), _line(t, "1-3年").encode("gbk")) for i, t in enumerate(texts)]
    got = [r.salary for r in postings.lower_bounds(byte_lines(spark, rows)).orderBy("byte_offset")
           .collect()]
    assert got == [15, 12, 8000, None, None, None, None, 15, 12]


def test_counts_and_means(spark):
    df = _postings(spark)
    counts = {(r.work_year, r.salary): r.postings for r in postings.level_counts(df).collect()}
    assert counts == {("3-5年", 15): 2, ("3-5年", 12): 1, ("10年以上", 30): 1}
    means = {r.work_year: (r.postings, r.avg_salary, r.min_salary, r.max_salary)
             for r in postings.mean_by_experience(df).collect()}
    assert means == {"3-5年": (3, 14, 12, 15), "10年以上": (1, 30, 30, 30)}


def test_paired_records_fixture(spark):
    rows = [("p/x.txt", i * 2, t.encode("gbk")) for i, t in enumerate(["h", "b", "", "a", "z"])]
    df = byte_lines(spark, rows)
    assert sorted(r.record for r in postings.paired(df).collect()) == ["a", "hb"]
    assert sorted(r.record for r in postings.paired(df, keep_partial=True).collect()) == [
        "a", "hb", "z"]


def test_paired_records_never_span_files(spark):
    rows = [(f, i * 3, f"{f}{i}".encode("gbk")) for f in ("u", "v") for i in range(5001)]
    got = postings.paired(byte_lines(spark, rows).repartition(7)).collect()
    assert len(got) == 5000
    for r in got:
        k = r.record_no
        assert r.record == f"{r.file}{2 * k}{r.file}{2 * k + 1}"


def test_repeated_postings(spark):
    dup = _line("15k-30k", "3-5年").encode("gbk")
    df = _postings(spark, [("jobs/b.csv", 40, dup), ("jobs/b.csv", 0, dup)])
    got = {r.text: (r.copies, r.files) for r in postings.repeated_records(df).collect()}
    assert got == {_line("15k-30k", "3-5年"): (2, 2)}


def test_salary_job_output(spark, scratch):
    src = os.path.join(scratch, "p")
    _postings(spark).write.parquet(src)
    out = os.path.join(scratch, "out")
    postings.run_salary_levels(spark, src, out, os.path.join(scratch, "rej"))
    text = "".join(open(p, encoding="utf-8").read()
                   for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text == "3-5年  12\n3-5年  15\n10年以上  30\n"


def test_records_of_three_lines(spark, scratch):
    rows = [("a.csv", n * 10, bytes([97 + n])) for n in range(7)]
    byte_lines(spark, rows).write.parquet(f"{scratch}/in")
    for keep, want in ((False, ["abc", "def"]), (True, ["abc", "def", "g"])):
        postings.run_paired_records(spark, f"{scratch}/in", f"{scratch}/out", keep_partial=keep, n=3)
        assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == want
