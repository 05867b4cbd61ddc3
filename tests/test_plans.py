"""Plans: filters reach the Parquet scan, partitions are pruned, no Python UDF."""

import io
import os
from contextlib import redirect_stdout

from gaugeflow import jobs
from gaugeflow.plans import query as Q
from gaugeflow.plans import store as PS
from tests import fixtures as FX
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df):
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def written_store(spark, scratch):
    path = scratch + "/store"
    PS.write_store(FX.store(spark), path)
    return PS.read_store(spark, path)


def test_query_prunes_and_pushes(spark, scratch):
    store = written_store(spark, scratch)
    text = plan_text(Q.sensor_query(store, "data:sensor1-level", FX.S, FX.E, FX.L, "Max"))
    scan = text[text.index("Scan parquet"):]
    assert "PartitionFilters: [" in scan and "day" in scan.split("PartitionFilters")[1][:300]
    assert "(family" in scan.split("PartitionFilters")[1].split("\n")[0]
    pushed = scan.split("PushedFilters: ")[1].split("\n")[0]
    assert "GreaterThanOrEqual(ts," in pushed and "LessThan(ts," in pushed
    assert "EqualTo(qualifier,sensor1-level)" in pushed
    read_schema = scan.split("ReadSchema: ")[1].split("\n")[0]
    assert "origin" not in read_schema and "w1" not in read_schema
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 2          # one aggregation, one final sort
    assert not any(node in text for node in PYTHON_NODES)


def test_multi_series_coalesce_is_hash_aggregated(spark, scratch):
    store = written_store(spark, scratch)
    text = plan_text(Q.bucket_aggregate(store, "tele:sensor1-tele2,data:sensor1-level",
                                        FX.S, FX.E, FX.L, "Mean"))
    assert "SortAggregate" not in text
    assert "HashAggregate" in text


def test_no_python_in_jobs(spark):
    tables = os.path.join(data_root(), "sf0.001")
    for name in ["parse_messages", "reject_messages", "all_series_downsample", "request_batch",
                 "request_replies", "late_messages", "unsubscribed_topics"]:
        text = plan_text(getattr(jobs, name)(spark, tables))
        assert not any(node in text for node in PYTHON_NODES), name
