"""Column expressions for splitting, tokenising, decoding and parsing line text.

Every helper returns a Spark ``Column`` built from built-in functions, so the
work stays inside the JVM and whole-stage code generation.  The split helpers
follow the classic Java ``String.split`` contract that line-oriented batch jobs
rely on: trailing empty fields are dropped, an empty text yields one empty
field, and a text made only of delimiters yields no field at all.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regex metacharacters that must be escaped when a delimiter is used literally.
_REGEX_META = set("\\^$.|?*+()[]{}")


def _escape(ch: str) -> str:
    return "\\" + ch if ch in _REGEX_META else ch


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, delimiter: str, runs: bool = False) -> Column:
    """Split ``text`` on a one-character ``delimiter`` (or on runs of it).

    Trailing empty fields are removed; ``''`` gives ``['']``; a text holding
    only delimiters gives ``[]``; a leading delimiter gives a leading empty
    field.  Null text gives null.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    text = _col(text)
    d = _escape(delimiter)
    trimmed = F.regexp_replace(text, d + "+\\z", "")
    pattern = d + "+" if runs else d
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )


# Marks that the word tokeniser turns into spaces before splitting.
WORD_MARKS = ",.:"


def word_tokens(text: Column | str, marks: str = WORD_MARKS) -> Column:
    """Tokens of a line: each of ``marks`` becomes a space, then split on single spaces.

    Case, tabs, other punctuation and Unicode form are kept, and empty tokens
    between spaces count as words.
    """
    spaced = F.translate(_col(text), marks, " " * len(marks))
    return split_fields(spaced, " ")


def _non_ascii_digit_map() -> tuple[str, str]:
    """Every non-ASCII decimal digit of the Basic Multilingual Plane and its ASCII value.

    Built from the Unicode database by rule: a character of category ``Nd``
    (full-width, Arabic-Indic, Devanagari, ... digits) reads as its decimal value.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS_FOR_UNICODE = _non_ascii_digit_map()


def parse_int32(text: Column | str, unicode_digits: bool = True) -> Column:
    """Strict 32-bit integer parse: optional ``+``/``-`` then decimal digits only.

    Blanks, letters, empty text and out-of-range values give null.  With
    ``unicode_digits`` any Unicode decimal digit (full-width and the like)
    counts as its value, as ``Integer.parseInt`` does.
    """
    text = _col(text)
    if unicode_digits:
        text = F.translate(text, UNICODE_DIGITS, ASCII_DIGITS_FOR_UNICODE)
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("int"))


def parse_ascii_long(text: Column | str) -> Column:
    """Strict 64-bit parse of an optional-sign run of ASCII digits, else null."""
    text = _col(text)
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("bigint"))


def decode_bytes(raw: Column | str, charset: str) -> Column:
    """Decode bytes, each malformed or truncated sequence becoming one U+FFFD.

    Legacy charsets such as GBK need the session flags set by
    ``recordflow.session.enable_legacy_charsets``.
    """
    return F.decode(_col(raw), charset)


REPLACEMENT_CHAR = "�"


def split_lines(text: Column | str) -> Column:
    """Lines of a whole text: LF, CR and CRLF end a line; a final terminator starts none."""
    text = _col(text)
    body = F.regexp_replace(text, "(?:\\r\\n|\\r|\\n)\\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, "\\r\\n|\\r|\\n", -1)
    )


def with_split_fields(df: DataFrame, text: Column | str, delimiter: str,
                      extract: dict[str, Callable[[Column], Column]], runs: bool = False) -> DataFrame:
    """Split ``text`` once per row and add one column per entry of ``extract``.

    Each ``extract`` function receives the field array and returns a column.
    The array is produced by a generator (``inline`` of a one-element array),
    so it is an attribute of its own: however many fields are taken, and
    however filters on them are pushed down, the line is split a single time.
    """
    holder = F.array(F.struct(split_fields(text, delimiter, runs).alias("_fields")))
    split = df.select("*", F.inline(holder))
    f = F.col("_fields")
    return split.select(*df.columns, *[fn(f).alias(name) for name, fn in extract.items()])
