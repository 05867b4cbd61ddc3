"""Bucketing against a plain loop over buckets, on generated points."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st

from gaugeflow.operators import buckets as B


def brute_force(points, start, stop, length, aggregator):
    out = {}
    k = 0
    while start + k * length <= stop - 1:
        lo = start + k * length
        hit = [(t, v) for t, v in points if start <= t < stop and lo <= t <= lo + length]
        if hit:
            vals = [np.float32(v) for _, v in hit]
            x = max(t for t, _ in hit)
            if aggregator == "Max":
                y = np.float32(np.nan) if any(np.isnan(vals)) else max(vals)
            elif aggregator == "Min":
                finite = [v for v in vals if not np.isnan(v)]
                y = min(finite) if finite else np.float32(np.nan)
            elif aggregator == "Mean":
                y = float(np.mean([float(v) for v in vals]))
            else:
                mx = np.float32(np.nan) if any(np.isnan(vals)) else max(vals)
                finite = [v for v in vals if not np.isnan(v)]
                mn = min(finite) if finite else np.float32(np.nan)
                y = np.float32(mx - mn)
            out[k] = (x, y)
        k += 1
    return out


def same(a, b, mean):
    if isinstance(a, float) and math.isnan(a):
        return math.isnan(float(b))
    if mean:
        return abs(a - float(b)) <= 1e-9 * max(1.0, abs(a))
    return np.float32(a) == np.float32(b) or (np.isnan(np.float32(a)) and np.isnan(np.float32(b)))


values = st.one_of(st.floats(-1e6, 1e6, width=32), st.just(float("nan")))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(start=st.integers(0, 50), span=st.integers(-5, 60), length=st.integers(1, 25),
       raw=st.lists(st.tuples(st.integers(0, 120), values), max_size=25),
       aggregator=st.sampled_from(["Max", "Min", "Mean", "Range"]))
def test_buckets_match_loop(spark, start, span, length, raw, aggregator):
    stop = start + span
    points = list({t: v for t, v in raw}.items())
    df = spark.createDataFrame([(t, v) for t, v in points], "ts bigint, value float")
    got = {r.bucket: (r.x, r.y) for r in
           B.downsample(B.bucket_assign(df, start, stop, length), aggregator).collect()}
    want = brute_force(points, start, stop, length, aggregator)
    assert sorted(got) == sorted(want)
    for k, (x, y) in want.items():
        assert got[k][0] == x
        assert same(got[k][1], y, aggregator == "Mean")
