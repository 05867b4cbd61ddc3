"""Water used and time in each state, second by second."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from gaugeflow.operators.durations import daily_consumption, state_durations
from tests.test_summaries import store_of

DAY = 86400
BEGIN = 20240 * DAY


def day(number):
    return date(1970, 1, 1) + timedelta(days=number)


def made_up_cells(values, seed, spread=4 * DAY):
    """Readings of two series at random seconds before, in and after two days."""
    rng = np.random.default_rng(seed)
    cells = {(int(BEGIN + at), name): str(rng.choice(values)) for name in ("x-total", "y-total")
             for at in rng.integers(-spread // 4, spread, 40)}
    cells |= {(BEGIN, "x-total"): values[0], (BEGIN + DAY, "x-total"): values[1], (BEGIN + 2 * DAY, "x-total"): values[0]}
    return cells


def test_consumption(spark):
    cells = made_up_cells(["5", "100.5", "7", "0", "-3", "nan", "on"], 1)
    store = store_of(spark, [(ts, "data", name, raw) for (ts, name), raw in cells.items()]
                     + [(BEGIN + 5, "data", "x-total-2", "8"), (BEGIN + 9, "data", "x-total-2", "9"),
                        (BEGIN + 5, "data", "once-total", "8")])
    want = defaultdict(float)
    for name in ("x-total", "y-total"):
        counted = sorted((ts, float(raw)) for (ts, own), raw in cells.items()
                         if own == name and raw not in ("-3", "nan", "on"))
        for (t0, v0), (t1, v1) in zip(counted, counted[1:]):
            for second in range(max(t0, BEGIN), min(t1, BEGIN + 2 * DAY)):
                want[name, day(second // DAY)] += (v1 if v1 < v0 else v1 - v0) / (t1 - t0)
    found = {(r.qualifier, r.day): r.amount for r in daily_consumption(store, BEGIN, BEGIN + 2 * DAY, "-total").collect()}
    assert found == pytest.approx(dict(want))


@pytest.mark.parametrize("start, stop", [(BEGIN, BEGIN + 2 * DAY), (BEGIN + 700, BEGIN + DAY + 33), (BEGIN, BEGIN)])
def test_states(spark, start, stop):
    cells = made_up_cells(["on", "off", "ON", "", "4", "on "], 2)
    seconds, entries = defaultdict(int), defaultdict(int)
    for name in ("x-total", "y-total"):
        own = sorted((ts, raw) for (ts, series), raw in cells.items() if series == name)
        for k, (ts, raw) in enumerate(own):
            until = own[k + 1][0] if k + 1 < len(own) else stop
            for second in range(max(ts, start), min(until, stop)):
                seconds[name, raw, day(second // DAY)] += 1
            if start <= ts < stop and (not k or own[k - 1][1] != raw):
                entries[name, raw, day(ts // DAY)] += 1
    want = {(*key, n, entries[key]) for key, n in seconds.items() if key[1] != "4"}
    store = store_of(spark, [(ts, "data", name, raw) for (ts, name), raw in cells.items()])
    found = state_durations(store, start, stop).select("qualifier", "state", "day", "seconds", "entries").collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_cells(spark):
    store = store_of(spark, [(BEGIN, "data", "x", "on")]).limit(0)
    assert daily_consumption(store, BEGIN, BEGIN + DAY, "").count() == 0
    assert state_durations(store, BEGIN, BEGIN + DAY).count() == 0
