"""Streaming ingest, reject counts and store merge across batches and restarts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeflow import jobs
from gaugeflow.operators import cells as C
from gaugeflow.plans import ingest as PI
from gaugeflow.plans import store as PS
from tests import fixtures as FX
from tests.conftest import data_root

SCHEMA = pa.schema([("seq", pa.int64()), ("topic", pa.string()), ("payload", pa.string()),
                    ("received_at", pa.timestamp("us", tz="UTC"))])


def drop_file(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[], [], [], []]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, SCHEMA)],
                                 schema=SCHEMA)
    pq.write_table(table, os.path.join(folder, name))


def table_rows(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "sensor_messages.parquet"))
    return list(zip(*[t.column(i).to_pylist() for i in range(4)]))


def test_batch_ingest_rerun_adds_nothing(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    sinks = PI.IngestSinks.under(scratch + "/sinks")
    args = [jobs._read(spark, tables, t) for t in
            ("sensor_messages", "topic_filters", "declared_families")]
    once = PI.ingest_batch(spark, *args, sinks, "b1").count()
    twice = PI.ingest_batch(spark, *args, sinks, "b1").count()
    other_id = PI.ingest_batch(spark, *args, sinks, "b2").count()
    assert once == twice == other_id
    lines = PI.read_archive(spark, sinks.archive).count()
    assert lines == jobs.raw_archive(spark, tables).count()


def test_store_merge_replay_changes_nothing(spark, scratch):
    store_path = scratch + "/store"
    empty = spark.createDataFrame([], "row_key string, family string, qualifier string, "
                                      "value string, version bigint")
    PS.write_store(C.resolve_writes(C.snapshot_writes(empty, FX.FAMILIES)), store_path)
    cells = FX.cell_log(spark)
    PS.merge_into_store(spark, store_path, cells)
    once = sorted(map(tuple, PS.read_store(spark, store_path).collect()))
    PS.merge_into_store(spark, store_path, cells)          # a replayed micro-batch
    twice = sorted(map(tuple, PS.read_store(spark, store_path).collect()))
    assert once == twice and len(once) == 11
