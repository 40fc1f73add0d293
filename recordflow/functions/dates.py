"""Lenient reading of loosely written ``year/month/day`` dates.

Service exports write dates as ``yy/MM/dd``, ``yyyy/M/d`` or with a time
after the day.  A strict parser rejects most of them; this one accepts what a
lenient ``SimpleDateFormat('yy/MM/dd')`` accepts, with a fixed century rule
instead of one that moves with today's date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year '/' month '/' day, each one to four ASCII digits, anything after the day ignored
DATE_PREFIX = "^([0-9]{1,4})/([0-9]{1,4})/([0-9]{1,4})"


def lenient_date(text: Column | str, century_start: int = 1950) -> Column:
    """Read ``text`` as a date, or null when it does not start with ``y/m/d``.

    A year of exactly two digits falls in the hundred years starting at
    ``century_start`` (50-99 are 19xx and 00-49 are 20xx for 1950); other
    years are literal.  Months and days roll over: the result is 1 January of
    the year plus ``month - 1`` months plus ``day - 1`` days, so ``15/02/30``
    is 2015-03-02.
    """
    text = F.col(text) if isinstance(text, str) else text
    year_txt = F.regexp_extract(text, DATE_PREFIX, 1)
    month = F.regexp_extract(text, DATE_PREFIX, 2).cast("int")
    day = F.regexp_extract(text, DATE_PREFIX, 3).cast("int")
    yy = year_txt.cast("int")
    base = century_start - century_start % 100
    pivot = century_start % 100
    year = F.when(
        F.length(year_txt) == 2,
        F.when(yy >= pivot, yy + base).otherwise(yy + base + 100),
    ).otherwise(yy)
    start = F.make_date(year, F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(start, month - 1), day - 1)
    return F.when(text.rlike(DATE_PREFIX), rolled)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``; negative when ``end`` comes first."""
    return F.datediff(end, start)
