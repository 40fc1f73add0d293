"""Sessions, quotas and spikes against plain loops, on records made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from conftest import line_table

from recordflow.plans import usage

HOUR = 3_600_000
START = 1_772_000_000_000


@pytest.fixture(scope="module")
def records():
    """``phone, ms, up, down``: a busy phone, pauses of exactly half an hour, equal times, negative amounts and odd years."""
    rng = random.Random(6)
    rows = [("busy", START + n * 1_799_000, 4000, 3) for n in range(300)]  # one session over many chunks
    rows += [("edge", START + n * HOUR // 2 + (n > 5), 1, 1) for n in range(10)]
    rows += [(f"p{n % 7}", START + rng.randrange(60 * 24) * HOUR, rng.randrange(-90_000, 200_000), rng.randrange(9)) for n in range(1500)]
    rows += [("same", START, 600_000, 0), ("same", START, 600_000, 0), ("same", START, -100_000, 0), ("same", START + 1, 1, 0)]
    return rows + [("old", -5 * HOUR, 1_000_000, 0), ("far", 253_402_300_800_000, 1_000_000, 0), ("far", 253_402_300_799_999, 999_999, 1)]


@pytest.fixture(scope="module")
def lines(spark, records):
    rows = [("a.log", n, f"{ms}\t{phone}\td\t{up}\t{down}\t200") for n, (phone, ms, up, down) in enumerate(records)]
    rows += rows[:50] + [("a.log", 10**6, "x\tbusy\td\t1\t1\t200"), ("a.log", 10**6 + 1, f"{START}\tbusy\td\tx\t1\t200")]
    return line_table(spark, rows)


def _time(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def _by_phone(records):
    phones = defaultdict(list)
    for phone, ms, up, down in sorted(records, key=lambda r: r[1]):
        if ms < 253_402_300_800_000:
            phones[phone].append((ms, up + down))
    return phones


@pytest.mark.parametrize("chunk", [HOUR, 6 * HOUR, 10_000 * HOUR])
def test_sessions_do_not_depend_on_chunks(lines, records, chunk):
    want = []
    for phone, rows in _by_phone(records).items():
        for n, (ms, total) in enumerate(rows):
            if n == 0 or ms - rows[n - 1][0] > HOUR // 2:
                want.append([phone, _time(ms), None, 0, 0])
            want[-1][2:] = [_time(ms), want[-1][3] + 1, want[-1][4] + total]
    got = usage.sessions(lines, chunk_ms=chunk).collect()
    assert sorted(map(list, got)) == sorted(want)
    assert [r.lines for r in got if r.phone == "busy"] == [300]


@pytest.mark.parametrize("chunk", [7 * HOUR, 10_000 * HOUR])
def test_quota_is_reached_at_the_first_time(lines, records, chunk):
    want = {}
    for phone, rows in _by_phone(records).items():
        used = defaultdict(int)
        for n, (ms, total) in enumerate(rows):
            month = _time(ms).date().replace(day=1)
            used[month] += total
            last_of_time = n + 1 == len(rows) or rows[n + 1][0] != ms
            if last_of_time and used[month] >= 1_000_000 and (phone, month) not in want:
                want[phone, month] = (_time(ms), used[month])
    assert want["same", _time(START).date().replace(day=1)] == (_time(START), 1_100_000)
    got = usage.quota_reached(lines, chunk_ms=chunk).collect()
    assert len(got) == len(want) and {(r.phone, r.month): (r.reached_at, r.used) for r in got} == want


def test_spikes_stand_out_from_the_week_before(spark):
    day = 24 * HOUR
    amounts = {0: 70, 3: 0, 7: 100, 8: 5, 15: 50, 22: 71, 23: 10**6}
    rows = [("a.log", n, f"{START + n * day}\tp\td\t{amount}\t0\t200") for n, amount in amounts.items()]
    got = usage.usage_spikes(line_table(spark, rows)).orderBy("day").collect()
    assert [(r.day, r.total, r.before) for r in got] == [
        (_time(START + n * day).date(), total, before) for n, total, before in [(7, 100, 70), (15, 50, 5), (23, 10**6, 71)]]
