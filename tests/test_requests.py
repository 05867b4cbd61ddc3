"""Submitted queries: validation and the one-job batch against plain per-request runs."""

import calendar
import datetime as dt
import json
import os
import re

import pytest

from gaugeflow import jobs
from gaugeflow.functions.text import split_dropping_trailing
from gaugeflow.plans import query as Q
from tests.conftest import data_root

LONG_MAX = 2 ** 63 - 1


def bound(text):
    if text is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", text):
        value = int(text)
        return value if -LONG_MAX - 1 <= value <= LONG_MAX else None
    try:
        parsed = dt.datetime.strptime(text, "%d/%m/%Y %I:%M:%S %p")
    except ValueError:
        return None
    return calendar.timegm(parsed.timetuple())


def validate(row):
    start, stop = bound(row.start_arg), bound(row.stop_arg)
    length = int(row.length_arg) if re.fullmatch(r"[+-]?[0-9]+", row.length_arg) else None
    reason = None
    if row.series is None or any(len(split_dropping_trailing(s, ":")) < 2
                                 for s in split_dropping_trailing(row.series, ",")):
        reason = "bad_series"
    elif start is None:
        reason = "bad_start"
    elif stop is None:
        reason = "bad_stop"
    elif length is None or length <= 0:
        reason = "bad_length"
    elif row.aggregator not in ("Max", "Min", "Mean", "Range"):
        reason = "unknown_aggregator"
    return (row.request_id, reason, start, stop, length, row.connection == "Async")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation(spark, folder):
    tables = os.path.join(data_root(), folder)
    requests = jobs._read(spark, tables, "query_requests").collect()
    got = sorted(tuple(r) for r in jobs.request_validation(spark, tables).collect())
    assert got == sorted(validate(r) for r in requests)


def per_request(spark, store, requests):
    """Each valid request run alone; None marks a request that fails."""
    out = {}
    for r in requests:
        v = validate(r)
        if v[1] is not None:
            continue
        try:
            rows = Q.sensor_query(store, r.series, v[2], v[3], v[4], r.aggregator).collect()
        except Exception:
            out[r.request_id] = None
            continue
        out[r.request_id] = [(x.bucket, x.x, x.y) for x in rows]
    return out


def close(a, b):
    return a == b or (a != a and b != b) or abs(a - b) <= 1e-9 * max(1.0, abs(a))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_and_replies_match_single_runs(spark, folder, scratch):
    tables = os.path.join(data_root(), folder)
    store = jobs.store(spark, tables)
    requests = jobs._read(spark, tables, "query_requests").collect()
    alone = per_request(spark, store, requests)

    batch = {}
    for r in jobs.request_batch(spark, tables).collect():
        batch.setdefault(r.request_id, []).append((r.bucket, r.x, r.y))
    want = {k: v for k, v in alone.items() if v}
    assert sorted(batch) == sorted(want)
    for k, rows in want.items():
        got = sorted(batch[k])
        assert [g[:2] for g in got] == [w[:2] for w in rows]
        assert all(close(g[2], w[2]) for g, w in zip(got, rows))

    replies = {r.request_id: r for r in jobs.request_replies(spark, tables).collect()}
    assert len(replies) == len(requests)
    for r in requests:
        reason = validate(r)[1]
        reply = replies[r.request_id]
        if reason not in (None, "unknown_aggregator"):
            assert reply.status == "invalid" and reply.json is None
        elif reason == "unknown_aggregator":
            assert reply.status == "ok"
            assert reply.json == '{"result":[{"x":"null","y":"null"}]}'
        elif alone[r.request_id] is None:
            assert reply.status == "failed" and reply.json is None
        else:
            assert reply.status == "ok"
            doc = json.loads(reply.json)["result"]
            assert [d["x"] for d in doc] == [w[1] for w in alone[r.request_id]]

    outbox = scratch + "/outbox"
    first = jobs.request_outbox(spark, tables, outbox).count()
    again = jobs.request_outbox(spark, tables, outbox).count()
    sendable = [r for r in requests if r.connection == "Async"
                and replies[r.request_id].status == "ok" and r.reply_topic is not None]
    assert first == again == 2 * len(sendable)


def test_placeholder_needs_no_tables(spark, scratch):
    missing = scratch + "/none"
    found = jobs.sensor_query_document(spark, missing, aggregator="Median").collect()
    assert len(found) == 1 and '"null"' in found[0][0]
    assert jobs.sensor_query_async(spark, missing, aggregator="Median", outbox_path=scratch + "/out").count() == 2
