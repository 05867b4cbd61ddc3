"""Known answers on small inputs: parsing, rejects, buckets, documents, dates."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from gaugeflow.operators import ingest as I
from gaugeflow.operators import scan as SC
from gaugeflow.plans import query as Q
from tests import fixtures as FX


def f32(x):
    return np.float32(x)


def test_subscription_and_counts(spark):
    subscribed = I.topic_filter(FX.messages(spark), FX.PATTERNS)
    assert sorted(r.seq for r in subscribed.collect()) == list(range(1, 12))
    log = FX.cell_log(spark)
    assert log.count() == 12
    st = FX.store(spark)
    assert st.count() == 11
    assert st.select("ts").distinct().count() == 9
    late = st.where((F.col("ts") == 1447352145) & (F.col("qualifier") == "sensor1-level"))
    assert [r.raw for r in late.collect()] == ["12"]


EXPECTED = {  # bucket: (x, Max, Min, Mean, Range)
    0: (1447352151, 20.25, 10.5, 14.25, 9.75),
    1: (1447352160, 20.25, 0.1, 10.175000000745058, 20.15),
    4: (1447352199, 5.0, 5.0, 5.0, 0.0),
    5: (1447352199, 5.0, 5.0, 5.0, 0.0),
    27: (1447352472, 7.0, 7.0, 7.0, 0.0),
}


@pytest.mark.parametrize("agg,col", [("Max", 1), ("Min", 2), ("Mean", 3), ("Range", 4)])
def test_single_series_buckets(spark, agg, col):
    rows = Q.sensor_query(FX.store(spark), "data:sensor1-level", FX.S, FX.E, FX.L, agg).collect()
    assert [r.bucket for r in rows] == sorted(EXPECTED)
    for r in rows:
        x, *ys = EXPECTED[r.bucket]
        assert r.x == x
        want = ys[col - 1]
        if agg == "Mean":
            assert abs(r.y - want) <= 1e-12 * max(1.0, abs(want))
        else:
            assert f32(r.y) == f32(want)


def test_several_series_coalesce(spark):
    st = FX.store(spark)
    both = {r.bucket: r for r in Q.bucket_summary(
        st, "tele:sensor1-tele2,data:sensor1-level", FX.S, FX.E, FX.L).collect()}
    assert f32(both[1].min_y) == f32(-65.0)
    assert abs(both[1].mean_y - (-14.883333332836628)) < 1e-12
    assert f32(both[1].range_y) == f32(85.25)
    assert f32(both[0].min_y) == f32(10.5)
    flow = {r.bucket: r for r in Q.bucket_summary(
        st, "data:sensor1-level,data:sensor1-flow", FX.S, FX.E, FX.L).collect()}
    assert f32(flow[0].min_y) == f32(2.0)
    assert abs(flow[0].mean_y - 11.416666666666666) < 1e-12
    assert f32(flow[0].range_y) == f32(18.25)
    assert f32(flow[1].min_y) == f32(0.1)


def test_non_number_fails_only_when_read(spark):
    rows = [(1, "site/sensor/a", "1447352140,data:a,v:on"),
            (2, "site/sensor/a", "1447352140,data:b,v:1.5")]
    st = FX.store(spark, rows)
    with pytest.raises(Exception):
        Q.sensor_query(st, "data:b-v,data:a-v", FX.S, FX.E, FX.L, "Max").collect()
    with pytest.raises(Exception):
        Q.sensor_query(st, "data:a-v", FX.S, FX.E, FX.L, "Max").collect()
    # tele sorts after data, so the hidden text value is never parsed
    rows2 = [(1, "site/sensor/a", "1447352140,tele:a,v:on"),
             (2, "site/sensor/a", "1447352140,data:b,v:1.5")]
    st2 = FX.store(spark, rows2)
    out = Q.sensor_query(st2, "tele:a-v,data:b-v", FX.S, FX.E, FX.L, "Max").collect()
    assert [(r.bucket, r.y) for r in out] == [(0, 1.5)]


def test_argument_errors(spark):
    st = FX.store(spark)
    for selector in ["data", "data:", "a:b,,c:d"]:
        with pytest.raises(ValueError):
            Q.sensor_query(st, selector, FX.S, FX.E, FX.L, "Max")
    with pytest.raises(ValueError):
        Q.sensor_query(st, "data:sensor1-level", FX.S, FX.E, 0, "Max")
    with pytest.raises(ValueError):
        Q.sensor_query(st, "data:sensor1-level", FX.S, FX.E, FX.L, "max")
    assert Q.sensor_query(st, "data:sensor1-level", FX.E, FX.S, FX.L, "Max").count() == 0


# Made-up payloads, one per reject rule and odd-but-storable form.
REJECTS = [
    (None, "too_few_fields"), ("", "too_few_fields"),
    ("1447352139,data:sensor1", "too_few_fields"),
    (",data:sensor1,level:1", "bad_key"), ("abc,data:sensor1,level:1", "bad_key"),
    ("99999999999999999999,data:s,level:1", "bad_key"), ("-5,data:s,level:1", "bad_key"),
    ("1447352139,sensor1,level:1", "bad_series"), ("1447352139,data:,level:1", "bad_series"),
    ("1447352139,data:sensor1,level:1,flow", "bad_pair"),
    ("1447352139,data:sensor1,level:", "bad_pair"),
    ("1447352139,data:sensor1,,level:1", "bad_pair"),
    ("1447352139,other:sensor1,level:1", "unknown_family"),
    ("1447352139,Data:sensor1,level:1", "unknown_family"),
]

STORED = [
    ("1447352139,data:sensor1,level:1:2", [("sensor1-level", "1")]),
    ("1447352139,data:sensor1:x,level:1,,", [("sensor1-level", "1")]),
    ("1447352139,data:sensor1,level::2", [("sensor1-level", "")]),
    ("1447352139,data:sensor1,:5", [("sensor1-", "5")]),
    ("1447352139,data:sensor1, level:1", [("sensor1- level", "1")]),
    ("1447352139,data:sensor1,level:1,level:2", [("sensor1-level", "1"), ("sensor1-level", "2")]),
    ("1447352139,data:sensor1,state:on", [("sensor1-state", "on")]),
    ("1447352139,data:Tänk 1,level:1\n", [("Tänk 1-level", "1\n")]),
    ("01447352139,data:s,m:1", [("s-m", "1")]),
]


def test_reject_rules(spark):
    rows = [(i, "site/sensor/x", p) for i, (p, _) in enumerate(REJECTS)]
    c = I.classified(I.unique_messages(FX.messages(spark, rows).select("seq", "payload")),
                     FX.FAMILIES)
    got = {r.seq: r.reason for r in I.reject_messages(c).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(REJECTS)}
    assert I.parse_messages(c).count() == 0


def test_odd_but_storable(spark):
    rows = [(i, "site/sensor/x", p) for i, (p, _) in enumerate(STORED)]
    c = I.classified(I.unique_messages(FX.messages(spark, rows).select("seq", "payload")),
                     FX.FAMILIES)
    assert I.reject_messages(c).count() == 0
    parsed = I.parse_messages(c).orderBy("seq", "pos").collect()
    for i, (_, cells) in enumerate(STORED):
        assert [(r.qualifier, r.raw) for r in parsed if r.seq == i] == cells
    assert {r.ts for r in parsed} == {1447352139}


def test_wide_rows_and_preview(spark):
    st = FX.store(spark)
    cells = SC.range_scan(st, FX.S, 1447352156)
    wide = SC.wide_rows(cells, [("tele", "sensor1-tele2"), ("data", "sensor1-level"),
                                ("data", "sensor1-flow")]).orderBy("ts").collect()
    assert [tuple(r) for r in wide] == [
        (1447352139, "1447352139,2,10.5", "2", "10.5", None),
        (1447352145, "1447352145,12", None, "12", None),
        (1447352151, "1447352151,20.25,-70", None, "20.25", "-70"),
        (1447352155, "1447352155,-65", None, None, "-65")]
    preview = SC.preview_rows(st, ["data", "tele"], FX.S, 1).collect()
    assert sorted((r.ts, r.qualifier) for r in preview) == [
        (1447352139, "sensor1-flow"), (1447352139, "sensor1-level")]
    assert SC.preview_rows(st).count() == 11


def test_topic_patterns_by_join_match_compiled(spark, monkeypatch):
    from gaugeflow.functions import topics as T
    # Made-up topics and subscriptions covering '+', a final '#', the root '#'
    # pattern, empty levels and case.
    topics = ["a/b/c", "a/b", "a/b/", "a", "A/b/c", "x/network/gw", "y/network/gw/z",
              "a/bb/c", "", None, "q/r/s/t", "a/b/c/d/e"]
    patterns = [("a/b/#", True), ("+/network/gw", True), ("q/+/s/+", True), ("a/+/c", True),
                ("zz/#", False), ("a/b/#", True)]
    msgs = spark.createDataFrame([(i, t) for i, t in enumerate(topics)], "seq bigint, topic string")
    filters = spark.createDataFrame([(i, p, e) for i, (p, e) in enumerate(patterns)],
                                    "filter_id bigint, pattern string, enabled boolean")
    compiled = {r.seq for r in I.topic_filter_table(msgs, filters).collect()}
    assert compiled == {0, 1, 2, 5, 7, 10, 11}
    monkeypatch.setattr(T, "MAX_PATTERNS", 1)
    joined = {r.seq for r in I.topic_filter_table(msgs, filters).collect()}
    assert joined == compiled
    everything = spark.createDataFrame([(0, "#", True)], "filter_id bigint, pattern string, "
                                                         "enabled boolean")
    assert {r.seq for r in I.topic_filter_table(msgs, everything).collect()} == \
        {i for i, t in enumerate(topics) if t is not None}


def test_archive_replay_keeps_the_last_write(spark, scratch):
    from gaugeflow.operators import cells as C
    from gaugeflow.plans import ingest as PI
    prepared = PI.prepare_messages(FX.messages(spark, FX.MESSAGES_F1), FX.PATTERNS, FX.FAMILIES)
    PI.write_archive(spark, prepared, scratch + "/archive", "b1", records_per_file=3)
    lines = PI.ordered_archive(spark, scratch + "/archive")
    assert sorted(r.position for r in lines.collect()) == list(range(1, 12))
    import glob
    files = glob.glob(scratch + "/archive/lines/**/part-*", recursive=True)
    counts = [sum(1 for _ in open(f, encoding="utf-8")) for f in files]
    assert sum(counts) == 11 and max(counts) <= 3
    replay = PI.archive_replay(lines, FX.FAMILIES).select("ts", "family", "qualifier", "raw")
    expected = C.cell_upsert(FX.cell_log(spark))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, expected.collect()))


# Made-up stored values: number spellings and text that is not a number.
NUMBERS = {" 3.5": 3.5, "1e3": 1000.0, "+7": 7.0, ".5": 0.5, "5.": 5.0, "0.1": 0.1,
           "16777217": 16777216.0, "1e40": float("inf"), "-0": -0.0, "\t2\n": 2.0,
           "nan": "nan", "-NaN": "nan", "+nan ": "nan", "inf": float("inf"),
           "-Infinity": float("-inf"), " +INF\n": float("inf"), "1E-2": 0.01}
NOT_NUMBERS = ["on", "off", "", "ERR", "--", "0x1F", "null", "1f", "1d", "1.2.3", "e5", ".",
               "+", "1e", "1e+", "nanx", "in f", "1,5", "١٢"]


def test_number_spellings(spark):
    from gaugeflow.functions.numbers import is_number, to_float32
    texts = list(NUMBERS) + NOT_NUMBERS + [None]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = {r.raw: (r.ok, r.v) for r in df.select(
        "raw", is_number(F.col("raw")).alias("ok"), to_float32(F.col("raw")).alias("v")).collect()}
    for text, want in NUMBERS.items():
        ok, value = got[text]
        assert ok, text
        if want == "nan":
            assert value != value, text
        else:
            assert f32(value) == f32(want), text
    for text in NOT_NUMBERS + [None]:
        assert got[text] == (False, None), text


def test_null_family_is_undeclared_in_list_and_table_form(spark):
    from gaugeflow.operators import cells as C
    from gaugeflow.schemas import SNAPSHOT
    snapshot = spark.createDataFrame(
        [("1447352139", "data", "a-b", "1", 1), ("1447352140", None, "a-b", "2", 1),
         ("1447352141", "other", "a-b", "3", 1)], SNAPSHOT.simpleString().replace("struct<", "").rstrip(">"))
    table = spark.createDataFrame([(name,) for name in FX.FAMILIES], "family string")
    for families in (FX.FAMILIES, table):
        assert [r.family for r in C.snapshot_writes(snapshot, families).collect()] == ["data"]
        assert {r.family for r in C.snapshot_rejects(snapshot, families).collect()} == {None, "other"}


def test_empty_selector_means_all_series(spark):
    store = FX.store(spark)
    every = Q.sensor_query(store, " :x", FX.S, FX.E, FX.L, "Max").collect()
    named = Q.sensor_query(store, "data:sensor1-flow,data:sensor1-level,tele:sensor1-tele2",
                           FX.S, FX.E, FX.L, "Max").collect()
    assert every == named and len(every) > 0
    lines = {r.ts: r.line for r in SC.wide_rows(store, None).collect()}
    assert lines[1447352139] == "1447352139,2,10.5"
    assert lines[1447352151] == "1447352151,20.25,-70"


def test_counts_fail_on_text_like_the_query(spark):
    from pyspark.errors import PySparkException
    rows = [(1, "site/sensor/t", "1447352140,data:s,m:on")]
    for query in (Q.bucket_counts, Q.bucket_summary):
        with pytest.raises(PySparkException):
            query(FX.store(spark, rows), "data:s-m", FX.S, FX.E, FX.L).collect()
    counts = Q.bucket_counts(FX.store(spark), "data:sensor1-level", FX.S, FX.E, FX.L).collect()
    assert {r.bucket: r.points for r in counts} == {0: 3, 1: 2, 4: 1, 5: 1, 27: 1}


def test_unsubscribed_topics_join_path(spark, monkeypatch):
    import os
    from gaugeflow import jobs
    from gaugeflow.functions import topics as T
    from tests.conftest import data_root
    tables = os.path.join(data_root(), "odd")
    compiled = sorted(map(tuple, jobs.unsubscribed_topics(spark, tables).collect()),
                      key=repr)
    monkeypatch.setattr(T, "MAX_PATTERNS", 1)
    joined = sorted(map(tuple, jobs.unsubscribed_topics(spark, tables).collect()), key=repr)
    assert compiled == joined and len(compiled) > 0


def test_payload_of_many_pairs_is_judged_by_all_of_them(spark):
    pairs = ",m:1" * 20_000
    rows = [(1, "1,data:s" + pairs), (2, f"1,data:s{pairs},m:"), (3, "9" * 19 + ",data:s" + pairs)]
    messages = spark.createDataFrame(rows, "seq bigint, payload string")
    reasons = {r.seq: r._reason for r in I.classified(messages, FX.FAMILIES).collect()}
    assert reasons == {1: None, 2: "bad_pair", 3: "bad_key"}
