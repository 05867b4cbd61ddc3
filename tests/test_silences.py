"""Alarms for silent devices, whatever the order in which messages stream in."""

import datetime as dt
import random

import pytest
from gaugeflow.streaming import silences as SL
from gaugeflow.streaming import start_silence_alarms

HOUR = 3600
BEGIN = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def subscriptions(spark):
    return spark.createDataFrame([("site/#", True)], "pattern string, enabled boolean")


def expected(arrivals, threshold):
    now = max(at for _, at in arrivals)
    found = set()
    for topic in {topic for topic, _ in arrivals}:
        times = sorted({at for name, at in arrivals if name == topic})
        for at, back in zip(times, times[1:] + [None]):
            if (back or now) - at > dt.timedelta(seconds=threshold):
                found.add((topic, at, at + dt.timedelta(seconds=threshold), back))
    return found


def rows_of(frame):
    return {tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row)
            for row in frame.collect()}


def test_exactly_the_threshold_is_no_silence(spark):
    rows = [("a", BEGIN), ("a", BEGIN + dt.timedelta(seconds=HOUR)), ("a", BEGIN + dt.timedelta(seconds=2 * HOUR, microseconds=1))]
    spans = SL.active_spans(spark.createDataFrame(rows, "topic string, received_at timestamp"), HOUR)
    assert len(rows_of(SL.silences(spans, HOUR))) == 1
    assert SL.silences(spans.limit(0), HOUR).count() == 0
    with pytest.raises(ValueError):
        start_silence_alarms(spans, subscriptions(spark), "unused", "unused", 0)
