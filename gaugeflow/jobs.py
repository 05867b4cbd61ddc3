"""Ready-to-run jobs over a folder of the back end's Parquet tables.

Each job takes a SparkSession and the folder holding ``sensor_messages``,
``cell_snapshot``, ``query_requests``, ``topic_filters`` and
``declared_families`` (one ``<name>.parquet`` each) and returns a DataFrame.
Defaults describe the standard monthly report: June 2025, hourly buckets, the
main tank level and the main gateway's signal.

Tables the jobs write (cell log, rejects, archive, store, outboxes) live under
the session's shared scratch folder (see :func:`gaugeflow.session.scratch_root`),
keyed by a fingerprint of the input files and of this package's code, so the
store is built once and every later query reads it with partition pruning.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession, functions as F

from gaugeflow.functions.selectors import parse_selectors
from gaugeflow.functions.timetext import local_time_to_epoch as _local_time
from gaugeflow.functions.topics import enabled_patterns
from gaugeflow.operators import audit as A
from gaugeflow.operators.buckets import AGGREGATORS
from gaugeflow.operators import cells as C
from gaugeflow.operators import compare as CO
from gaugeflow.operators import durations as D
from gaugeflow.operators import ingest as I
from gaugeflow.operators import patterns as P
from gaugeflow.operators import related as RS
from gaugeflow.operators import requests as RQ
from gaugeflow.operators import results as R
from gaugeflow.operators import scan as S
from gaugeflow.operators import summaries as SU
from gaugeflow.plans import ingest as PI
from gaugeflow.plans import query as Q
from gaugeflow.plans import store as PS
from gaugeflow.plans import summaries as PU
from gaugeflow.schemas import REJECTS
from gaugeflow.session import (code_fingerprint, committed, input_fingerprint, new_folder,
                               scratch_root)
from gaugeflow.sources.tables import read_table, table_path

MONTH_START = 1748736000      # 2025-06-01 00:00:00 UTC
MONTH_STOP = 1751328000       # 2025-07-01 00:00:00 UTC
WEEK_STOP = 1749340800        # 2025-06-08 00:00:00 UTC
HOUR = 3600
TANK_LEVEL = "data:tank-main-level"
GATEWAY_SIGNAL = "tele:gw-main-rssi"
GATEWAY_AND_TANK = "tele:gw-main-rssi,data:tank-main-level"
TANK_AND_GATEWAY = "data:tank-main-level,tele:gw-main-rssi"
REPLY_TOPIC = "riverbend/replies/client-00-0001"
INGEST_TABLES = ["sensor_messages", "topic_filters", "declared_families"]
STORE_TABLES = INGEST_TABLES + ["cell_snapshot"]


# ---------------------------------------------------------------- plumbing

# DataFrames over tables the jobs wrote, kept per session so each table's
# folders are listed once rather than per query.
_OPENED: dict = {}
_BUILDING = threading.Lock()


def _session_key(spark) -> tuple:
    """Identifies a live session; a restarted context gets a new application id."""
    return (spark.sparkContext.applicationId, id(spark))


def _read(spark, tables_dir, name) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _fingerprint(spark, tables_dir, names) -> str:
    paths = [table_path(tables_dir, n) for n in names]
    return input_fingerprint(spark, paths) + code_fingerprint()


def _settings_memo(spark, tables_dir, name, compute):
    """A small settings value (pattern or family list), computed once per input."""
    key = (_session_key(spark), name, table_path(tables_dir, name),
           input_fingerprint(spark, [table_path(tables_dir, name)]))
    if key not in _OPENED:
        _OPENED[key] = compute(_read(spark, tables_dir, name))
    return _OPENED[key]


def _patterns(spark, tables_dir) -> list[str]:
    return _settings_memo(spark, tables_dir, "topic_filters", enabled_patterns)


def _families(spark, tables_dir) -> DataFrame:
    return _read(spark, tables_dir, "declared_families")


def _subscribed(spark, tables_dir, cols) -> DataFrame:
    messages = _read(spark, tables_dir, "sensor_messages").select(*cols)
    return I.topic_filter_table(messages, _read(spark, tables_dir, "topic_filters"))


def _classified(spark, tables_dir, keep_received=False) -> DataFrame:
    cols = ["seq", "topic", "payload"] + (["received_at"] if keep_received else [])
    subscribed = _subscribed(spark, tables_dir, cols)
    unique = I.unique_messages(subscribed.drop("topic"))
    return I.classified(unique, _families(spark, tables_dir))


def _cell_log(spark, tables_dir) -> DataFrame:
    """The cell log as written by batch ingest (ingested once per input)."""
    return _ingested(spark, tables_dir)["cell_log"]


def _ingested(spark, tables_dir) -> dict:
    """Run batch ingest once per input and code version; open its tables once."""
    sinks = ingest_sinks(spark, tables_dir)
    key = (_session_key(spark), sinks.cell_log)
    with _BUILDING:
        if key not in _OPENED:
            _OPENED[key] = _ingest_and_open(spark, tables_dir, sinks)
    return _OPENED[key]


def _ingest_and_open(spark, tables_dir, sinks) -> dict:
    batch_id = "b" + _fingerprint(spark, tables_dir, INGEST_TABLES)
    log = PI.ingest_batch(spark, _read(spark, tables_dir, "sensor_messages"),
                          _read(spark, tables_dir, "topic_filters"),
                          _read(spark, tables_dir, "declared_families"), sinks, batch_id)
    rejects = (PI.read_rejects(spark, sinks.rejects) if committed(spark, sinks.rejects)
               else spark.createDataFrame([], REJECTS))
    return {"cell_log": log, "rejects": rejects}


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current cell table, built once per input and code version.

    The opened DataFrame is kept for the session, so its file listing (one
    folder per day and family) is done once, not per query.
    """
    path = f"{scratch_root(spark)}/store-{_fingerprint(spark, tables_dir, STORE_TABLES)}"
    key = (_session_key(spark), path)
    if key not in _OPENED:
        log = _cell_log(spark, tables_dir)
        with _BUILDING:
            if key not in _OPENED:
                _OPENED[key] = PS.build_store(
                    spark, _read(spark, tables_dir, "cell_snapshot"),
                    _families(spark, tables_dir), log, path)
    return _OPENED[key]


def ingest_sinks(spark: SparkSession, tables_dir: str) -> PI.IngestSinks:
    fp = _fingerprint(spark, tables_dir, INGEST_TABLES)
    return PI.IngestSinks.under(f"{scratch_root(spark)}/ingest-{fp}")


# ---------------------------------------------------------------- ingest

def ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cell log, rejects and archive for all messages; return the cell log.

    Rerunning on the same input writes nothing new and returns the same rows.
    """
    sinks = ingest_sinks(spark, tables_dir)
    batch_id = "b" + _fingerprint(spark, tables_dir, INGEST_TABLES)
    return PI.ingest_batch(spark, _read(spark, tables_dir, "sensor_messages"),
                           _read(spark, tables_dir, "topic_filters"),
                           _read(spark, tables_dir, "declared_families"), sinks, batch_id)


def topic_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per subscribed message, values unchanged."""
    return I.unique_messages(_subscribed(spark, tables_dir,
                                         ["seq", "topic", "payload", "received_at"]))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cell_log(spark, tables_dir)


def reject_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingested(spark, tables_dir)["rejects"]


def raw_archive(spark: SparkSession, tables_dir: str,
                records_per_file: int = PI.DEFAULT_RECORDS_PER_FILE) -> DataFrame:
    """The archived payload lines, read back from the text files.

    With the default file size this is the archive batch ingest wrote; another
    ``records_per_file`` writes a separate archive with that cap.
    """
    if records_per_file == PI.DEFAULT_RECORDS_PER_FILE:
        _ingested(spark, tables_dir)
        return PI.read_archive(spark, ingest_sinks(spark, tables_dir).archive)
    root = new_folder(spark, "archive")
    PI.write_archive(spark, _classified(spark, tables_dir), root, "batch", records_per_file)
    return PI.read_archive(spark, root)


def ordered_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive batch ingest wrote, each line with its place in order of arrival."""
    _ingested(spark, tables_dir)
    return PI.ordered_archive(spark, ingest_sinks(spark, tables_dir).archive)


def archive_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild message cells from the archive batch ingest wrote, alone."""
    _ingested(spark, tables_dir)
    archive = PI.ordered_archive(spark, ingest_sinks(spark, tables_dir).archive)
    return PI.archive_replay(archive, _families(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reject_summary(reject_messages(spark, tables_dir))


def reject_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads grouped by form: which fault, how often, on how many devices."""
    columns = ["seq", "topic", "payload", "received_at"]
    unique = I.unique_messages(_subscribed(spark, tables_dir, columns))
    return A.reject_templates(I.classified(unique, _families(spark, tables_dir)))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_deliveries(_read(spark, tables_dir, "sensor_messages")
                                  .select("seq", "topic", "payload"))


def late_messages(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    stored = (_classified(spark, tables_dir, keep_received=True)
              .where(F.col("_reason").isNull())
              .select("seq", F.col("_ts").alias("ts"), "received_at"))
    return A.late_messages(stored, threshold_seconds)


def device_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscribed topic, how many messages came and how recent they are."""
    subscribed = _subscribed(spark, tables_dir, ["seq", "topic", "payload", "received_at"])
    classified = I.classified(I.unique_messages(subscribed), _families(spark, tables_dir))
    return A.device_last_seen(classified)


def device_day_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = HOUR) -> DataFrame:
    """Quality of each device's messages by day of arrival, to decide which devices need service."""
    columns = ["seq", "topic", "payload", "received_at"]
    unique = (_subscribed(spark, tables_dir, columns).groupBy(*columns)
              .agg(F.count(F.lit(1)).alias("deliveries")))
    return A.device_day_report(I.classified(unique, _families(spark, tables_dir)), threshold_seconds)


def unsubscribed_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unsubscribed_topics(_read(spark, tables_dir, "sensor_messages")
                                 .select("seq", "topic"), _read(spark, tables_dir, "topic_filters"))


# ---------------------------------------------------------------- cells and store

def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cell_upsert(_cell_log(spark, tables_dir))


def overwritten_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.overwritten_cells(_cell_log(spark, tables_dir))


def snapshot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.snapshot_cells(_read(spark, tables_dir, "cell_snapshot"),
                            _families(spark, tables_dir))


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.snapshot_rejects(_read(spark, tables_dir, "cell_snapshot"),
                              _families(spark, tables_dir))


def store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store(spark, tables_dir).select("ts", "family", "qualifier", "raw", "day")


def store_in_seconds(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the store with one time unit, so that queries in seconds find every reading."""
    return PS.write_in_seconds(store(spark, tables_dir), path or new_folder(spark, "seconds"))


def merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.merge_conflicts(_read(spark, tables_dir, "cell_snapshot"),
                             _families(spark, tables_dir), _cell_log(spark, tables_dir))


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.series_catalog(store(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str, start: int = MONTH_START,
                stop: int = MONTH_STOP, threshold_seconds: int = HOUR) -> DataFrame:
    return A.series_gaps(store(spark, tables_dir), start, stop, threshold_seconds)


def network_state(spark: SparkSession, tables_dir: str, start: int = MONTH_START,
                  stop: int = MONTH_STOP, step: int = HOUR) -> DataFrame:
    """Last known value of every series at regular moments, and its age."""
    return A.network_state(store(spark, tables_dir), start, stop, step)


def reading_outliers(spark: SparkSession, tables_dir: str, start: int = MONTH_START,
                     stop: int = MONTH_STOP, window_seconds: int = 24 * HOUR,
                     min_readings: int = 10, factor: float = 3) -> DataFrame:
    """Readings far outside what their series showed just before: bursts, leaks, faulty sensors."""
    return A.reading_outliers(store(spark, tables_dir), start, stop, window_seconds, min_readings, factor)


def series_quantiles(spark: SparkSession, tables_dir: str, start: int = MONTH_START,
                     stop: int = MONTH_STOP) -> DataFrame:
    """Median and 95th percentile of every series over a range of days, to set alarm limits.

    The first call stores a sketch for each series and day; all calls read those alone.
    """
    path = f"{scratch_root(spark)}/sketches-{_fingerprint(spark, tables_dir, STORE_TABLES)}"
    key = (_session_key(spark), path)
    if key not in _OPENED:
        _OPENED[key] = PU.write_day_sketches(store(spark, tables_dir), path)
    return SU.quantiles(_OPENED[key], start, stop, {"median": 0.5, "p95": 0.95})


def aligned_series(spark: SparkSession, tables_dir: str, first: str = TANK_LEVEL, second: str = GATEWAY_SIGNAL,
                   start: int = MONTH_START, stop: int = MONTH_STOP) -> DataFrame:
    """Compare two series that report at different times; each is ``family:qualifier``."""
    names = [tuple(name.split(":", 1)) for name in (first, second)]
    return CO.aligned_series(store(spark, tables_dir), *names, start, stop)


def daily_consumption(spark: SparkSession, tables_dir: str, start: int = MONTH_START, stop: int = MONTH_STOP,
                      ending: str = "-total") -> DataFrame:
    """Water used per meter and day from running counters, for billing and balances."""
    return D.daily_consumption(store(spark, tables_dir), start, stop, ending)


def state_durations(spark: SparkSession, tables_dir: str, start: int = MONTH_START,
                    stop: int = MONTH_STOP) -> DataFrame:
    """How long pumps, valves and sensors stood in each text state per day, for maintenance by running hours."""
    return D.state_durations(store(spark, tables_dir), start, stop)


def expected_level(spark: SparkSession, tables_dir: str, start: int = MONTH_START, stop: int = MONTH_STOP,
                   level_weight: float = 0.2, trend_weight: float = 0.01, season_weight: float = 0.1) -> DataFrame:
    """Forecast the day after a range for every series, hour by hour."""
    means = P.hourly_means(store(spark, tables_dir), start, stop)
    return P.expected_level(means, stop, level_weight, trend_weight, season_weight)


def level_shifts(spark: SparkSession, tables_dir: str, start: int = MONTH_START, stop: int = MONTH_STOP,
                 factor: float = 3) -> DataFrame:
    """Find when a tank level, pressure or other series changed its level for good."""
    return P.level_shifts(P.hourly_means(store(spark, tables_dir), start, stop), factor)


def related_series(spark: SparkSession, tables_dir: str, start: int = MONTH_START, stop: int = MONTH_STOP,
                   least_hours: int = 24, limit: float = 0.5) -> DataFrame:
    """Find sensors that move together, to spot redundant sensors and shared causes."""
    return RS.related_series(P.hourly_means(store(spark, tables_dir), start, stop), start, stop, least_hours, limit)


def unusual_shapes(spark: SparkSession, tables_dir: str, start: int = MONTH_START,
                   stop: int = MONTH_STOP) -> DataFrame:
    """Rate every stretch of 24 hours by how little it resembles any other of its series."""
    return P.unusual_shapes(P.hourly_means(store(spark, tables_dir), start, stop))


def chart_shape(spark: SparkSession, tables_dir: str, start: int = MONTH_START, stop: int = MONTH_STOP,
                columns: int = 100) -> DataFrame:
    """A few hundred readings of every series that keep the look of its curve."""
    return P.chart_shape(store(spark, tables_dir), start, stop, columns)


def non_numeric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.non_numeric_cells(store(spark, tables_dir))


def range_scan(spark: SparkSession, tables_dir: str, start: int | None = MONTH_START,
               stop: int | None = WEEK_STOP) -> DataFrame:
    return S.range_scan(store(spark, tables_dir), start, stop).select(
        "ts", "family", "qualifier", "raw")


def select_series(spark: SparkSession, tables_dir: str,
                  selector: str = TANK_AND_GATEWAY) -> DataFrame:
    return S.select_series(store(spark, tables_dir), selector).select(
        "ts", "family", "qualifier", "raw")


def preview_rows(spark: SparkSession, tables_dir: str, families=("data", "tele"),
                 start: int | None = MONTH_START, limit: int | None = 100) -> DataFrame:
    return S.preview_rows(store(spark, tables_dir), list(families) if families else None,
                          start, limit)


def wide_rows(spark: SparkSession, tables_dir: str, selector: str = GATEWAY_AND_TANK,
              start: int = MONTH_START, stop: int = WEEK_STOP) -> DataFrame:
    cells = S.range_scan(store(spark, tables_dir), start, stop)
    return S.wide_rows(cells, parse_selectors(selector))


# ---------------------------------------------------------------- queries

def first_present(spark: SparkSession, tables_dir: str, selector: str = GATEWAY_AND_TANK,
                  start: int = MONTH_START, stop: int = MONTH_STOP) -> DataFrame:
    return Q.first_present(store(spark, tables_dir), selector, start, stop)


def typed_points(spark: SparkSession, tables_dir: str, selector: str = GATEWAY_AND_TANK,
                 start: int = MONTH_START, stop: int = MONTH_STOP) -> DataFrame:
    return Q.typed_points(store(spark, tables_dir), selector, start, stop)


def bucket_assign(spark: SparkSession, tables_dir: str, selector: str = TANK_LEVEL,
                  start: int = MONTH_START, stop: int = MONTH_STOP,
                  length: int = HOUR) -> DataFrame:
    return Q.bucket_assign(store(spark, tables_dir), selector, start, stop, length)


def _bucket(aggregator):
    def job(spark: SparkSession, tables_dir: str, selector: str = TANK_LEVEL,
            start: int = MONTH_START, stop: int = MONTH_STOP, length: int = HOUR) -> DataFrame:
        return Q.bucket_aggregate(store(spark, tables_dir), selector, start, stop, length,
                                  aggregator)
    job.__name__ = f"bucket_{aggregator.lower()}"
    job.__doc__ = f"Downsample a series with the {aggregator} aggregator."
    return job


bucket_max = _bucket("Max")
bucket_min = _bucket("Min")
bucket_mean = _bucket("Mean")
bucket_range = _bucket("Range")


def sensor_query(spark: SparkSession, tables_dir: str, selector: str = TANK_LEVEL,
                 start: int = MONTH_START, stop: int = MONTH_STOP, length: int = HOUR,
                 aggregator: str = "Max") -> DataFrame:
    return Q.sensor_query(store(spark, tables_dir), selector, start, stop, length, aggregator)


def bucket_summary(spark: SparkSession, tables_dir: str, selector: str = TANK_LEVEL,
                   start: int = MONTH_START, stop: int = MONTH_STOP,
                   length: int = HOUR) -> DataFrame:
    return Q.bucket_summary(store(spark, tables_dir), selector, start, stop, length)


def bucket_counts(spark: SparkSession, tables_dir: str, selector: str = TANK_LEVEL,
                  start: int = MONTH_START, stop: int = MONTH_STOP,
                  length: int = HOUR) -> DataFrame:
    return Q.bucket_counts(store(spark, tables_dir), selector, start, stop, length)


def all_series_downsample(spark: SparkSession, tables_dir: str, start: int = MONTH_START,
                          stop: int = MONTH_STOP, length: int = HOUR,
                          aggregator: str = "Max") -> DataFrame:
    return Q.all_series_downsample(store(spark, tables_dir), start, stop, length, aggregator)


def result_json(spark: SparkSession, tables_dir: str, selector: str = TANK_LEVEL,
                start: int = MONTH_START, stop: int = MONTH_STOP, length: int = HOUR,
                aggregator: str = "Max") -> DataFrame:
    return Q.result_json(store(spark, tables_dir), selector, start, stop, length, aggregator)


def _store_for(spark, tables_dir, aggregator) -> DataFrame | None:
    """The store, unless the aggregator is unknown: its placeholder needs no data."""
    return store(spark, tables_dir) if aggregator in AGGREGATORS else None


def sensor_query_document(spark: SparkSession, tables_dir: str, selector: str = TANK_LEVEL,
                          start: int = MONTH_START, stop: int = MONTH_STOP,
                          length: int = HOUR, aggregator: str = "Max") -> DataFrame:
    return Q.sensor_query_document(spark, _store_for(spark, tables_dir, aggregator), selector, start, stop,
                                   length, aggregator)


def sensor_query_async(spark: SparkSession, tables_dir: str, selector: str = TANK_LEVEL,
                       start: int = MONTH_START, stop: int = MONTH_STOP, length: int = HOUR,
                       aggregator: str = "Max", reply_topic: str = REPLY_TOPIC,
                       outbox_path: str | None = None) -> DataFrame:
    outbox = outbox_path or new_folder(spark, "outbox")
    return Q.sensor_query_async(spark, _store_for(spark, tables_dir, aggregator), selector, start, stop,
                                length, aggregator, reply_topic, outbox)


def result_outbox(spark: SparkSession, tables_dir: str, selector: str = TANK_LEVEL,
                  start: int = MONTH_START, stop: int = MONTH_STOP, length: int = HOUR,
                  aggregator: str = "Max", reply_topic: str = REPLY_TOPIC,
                  outbox_path: str | None = None) -> DataFrame:
    """Append a result document and the end marker to an outbox table."""
    outbox = outbox_path or new_folder(spark, "outbox")
    doc = Q.result_json(store(spark, tables_dir), selector, start, stop, length, aggregator)
    rows = R.outbox_rows(doc, reply_topic).persist()   # two rows, kept for the caller
    R.append_outbox(rows, outbox)
    return rows


# ---------------------------------------------------------------- requests

def local_time_to_epoch(spark: SparkSession, tables_dir: str, offset: str = "+00:00") -> DataFrame:
    requests = _read(spark, tables_dir, "query_requests")
    return requests.select("request_id",
                           _local_time(F.col("start_arg"), offset).alias("start_epoch"),
                           _local_time(F.col("stop_arg"), offset).alias("stop_epoch"))


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RQ.validate_requests(_read(spark, tables_dir, "query_requests")).select(
        "request_id", "reason", "start", "stop", "length", "async")


def request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RQ.request_batch(spark, store(spark, tables_dir),
                            _read(spark, tables_dir, "query_requests"))


def request_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RQ.request_replies(spark, store(spark, tables_dir),
                              _read(spark, tables_dir, "query_requests")).select(
        "request_id", "status", "async", "json")


def request_outbox(spark: SparkSession, tables_dir: str,
                   outbox_path: str | None = None) -> DataFrame:
    """Append replies of asynchronous requests to an outbox; return the outbox."""
    outbox = outbox_path or new_folder(spark, "outbox")
    replies = RQ.request_replies(spark, store(spark, tables_dir),
                                 _read(spark, tables_dir, "query_requests"))
    RQ.append_request_outbox(spark, RQ.request_outbox_rows(replies), outbox)
    return spark.read.parquet(outbox).select("request_id", "topic", "seq", "payload")
