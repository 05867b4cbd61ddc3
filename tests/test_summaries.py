"""Quantile sketches, rollups kept current by a stream, and aligned series."""

import datetime as dt
import math
import os
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from gaugeflow.operators import compare as CO

DAY = 86400


def store_of(spark, rows):
    cells = spark.createDataFrame(rows, "ts long, family string, qualifier string, raw string")
    return cells.withColumn("day", F.expr("ts div 86400"))


def right_quantile(values, share, found):
    smaller, up_to = sum(v < found for v in values), sum(v <= found for v in values)
    return smaller <= (share + 0.01) * len(values) and up_to >= (share - 0.01) * len(values)


def rollup_of(values):
    """Buckets of every series from ``{(ts, family, qualifier): number}``, each reading placed by its bounds."""
    buckets = defaultdict(list)
    for (ts, family, qualifier), value in values.items():
        for length in (3600, DAY):
            for k in {ts // length, ts // length - 1}:
                if k >= 0 and k * length <= ts <= (k + 1) * length:
                    buckets[family, qualifier, length, k * length].append((ts, value))
    return {key: (max(points)[0], len(points), min(v for _, v in points), max(v for _, v in points),
                  sum(v for _, v in points) / len(points)) for key, points in buckets.items()}


def test_aligned_series_across_days(spark):
    # Made-up readings: the second series is silent for days, and one reading is keyed in milliseconds.
    a, b = ("data", "a"), ("tele", "b")
    ours = [(50, "1"), (100, "2"), (DAY - 1, "3"), (3 * DAY, "4"), (3 * DAY + 7, "5"), (9 * DAY, "6"), (60, "on")]
    theirs = [(90, "10"), (100, "20"), (2 * DAY, "-5"), (3 * DAY + 5, "x"), (8 * DAY, "1e1"), (DAY, "inf")]
    store = store_of(spark, [(ts, *a, raw) for ts, raw in ours] + [(ts, *b, raw) for ts, raw in theirs]
                     + [(1_600_000_000_000, *b, "1"), (1_600_000_000, *a, "0")])
    known = sorted((ts, float(raw)) for ts, raw in theirs if raw not in ("x", "inf")) + [(1_600_000_000, 1.0)]
    want = []
    for ts, value in [(ts, float(raw)) for ts, raw in ours if raw != "on"]:
        before, after = ([p for p in known if p[0] <= ts] or [None])[-1], next((p for p in known if p[0] >= ts), None)
        gap = after[0] - before[0] if before and after else None
        line = before[1] + (after[1] - before[1]) * (ts - before[0]) / gap if gap else before[1] if gap == 0 else None
        want.append((ts, value, line, gap))
    assert sorted(map(tuple, CO.aligned_series(store, a, b, 0, 10 * DAY).collect())) == sorted(want)
    assert [r.b for r in CO.aligned_series(store, a, b, 1_600_000_000, 1_600_000_001).collect()] == [1.0]
    assert all(r.a == r.b and r.gap_seconds == 0 for r in CO.aligned_series(store, b, b, 0, 10 * DAY).collect())
    assert CO.aligned_series(store, a, ("data", "none"), 0, 10 * DAY).where("b is null and gap_seconds is null").count() == 6


def test_aligned_series_of_a_busy_day(spark):
    # Made-up series: one reports every second of a day, the other every 1,000 seconds.
    rows = spark.range(DAY).select(F.col("id").alias("ts"), F.lit("data").alias("family"),
                                   F.explode(F.array(F.lit("a"), F.lit("b"))).alias("qualifier"))
    silent = (F.col("qualifier") == "b") & (F.col("ts") % 1000 != 0)
    store = rows.where(~silent).select("*", F.col("ts").cast("string").alias("raw"), F.lit(0).cast("long").alias("day"))
    found = CO.aligned_series(store, ("data", "a"), ("data", "b"), 0, DAY)
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
    assert found.where("b = ts or (b is null and ts > 86000)").count() == DAY
