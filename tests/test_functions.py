from pyspark.sql import functions as F

from recordflow.functions.dates import lenient_date
from recordflow.functions.text import parse_int32, split_fields, split_lines, word_tokens
from recordflow.operators.routing import route_by_prefix


def _eval(spark, values, expr_fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("s"))).collect()]


def test_split_fields_follows_java_split(spark):
    values = ["a,b,,", "", ",,,", ",a", "a", "a,,b", None]
    got = _eval(spark, values, lambda c: split_fields(c, ","))
    assert got == [["a", "b"], [""], [], ["", "a"], ["a"], ["a", "", "b"], None]


def test_split_fields_on_tab_runs(spark):
    values = ["1\t\t2\t3\t\t", "\t\t", "\tx", "a\t\t\tb"]
    got = _eval(spark, values, lambda c: split_fields(c, "\t", runs=True))
    assert got == [["1", "2", "3"], [], ["", "x"], ["a", "b"]]


def test_split_keeps_trailing_blank_before_newline(spark):
    # a Java '$' would match before the final newline; the trailing space must survive
    got = _eval(spark, ["a \n"], lambda c: split_fields(c, ","))
    assert got == [["a \n"]]


def test_word_tokens_fixture(spark):
    values = ["Red fox, red fox.", "", "...", " note: fox;"]
    got = _eval(spark, values, word_tokens)
    assert got == [["Red", "fox", "", "red", "fox"], [""], [], ["", "note", "", "fox;"]]


def test_parse_int32(spark):
    values = ["12", "+12", "-7", " 12", "12 ", "1２", "１２", "2147483647", "2147483648",
              "-2147483648", "", "NaN", "12a", "-", "+", "٣"]
    got = _eval(spark, values, parse_int32)
    assert got == [12, 12, -7, None, None, 12, 12, 2147483647, None, -2147483648, None, None,
                   None, None, None, 3]


def test_lenient_date(spark):
    import datetime as d

    values = ["15/01/01", "2015/1/16 9:30", "99/12/31", "00/01/05", "15/02/30", "-", "", "8",
              "15-01-01", "1/1/1", "49/1/1", "50/1/1"]
    got = _eval(spark, values, lenient_date)
    assert got == [d.date(2015, 1, 1), d.date(2015, 1, 16), d.date(1999, 12, 31),
                   d.date(2000, 1, 5), d.date(2015, 3, 2), None, None, None, None,
                   d.date(1, 1, 1), d.date(2049, 1, 1), d.date(1950, 1, 1)]


def test_split_lines(spark):
    values = ["a\nb\n", "a\r\nb", "a\rb\r\n", "\n", "a\n\n", "x"]
    got = _eval(spark, values, split_lines)
    assert got == [["a", "b"], ["a", "b"], ["a", "b"], [""], ["a", ""], ["x"]]


def test_longest_fitting_prefix_routes(spark):
    phones = spark.createDataFrame([("1341",), ("1350",), ("134",), ("1",), ("",), (None,)], "p string")

    def buckets(routes):
        return [r[0] for r in phones.select(route_by_prefix("p", routes, 9)).collect()]

    assert buckets({"13": 0, "134": 1, "1350": 2}) == [1, 2, 1, 9, 9, 9]
    assert buckets({}) == [9] * 6
