"""Stages of the corpus pipeline on documents without an id or with a repeated one."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeflow.sources import read_table


@pytest.fixture()
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_contaminated])
def test_documents_without_an_id_are_judged_alike(spark, tables, stage):
    docs = read_table(spark, tables, "documents")
    benchmark = read_table(spark, tables, "benchmark").select(F.lit(-1).cast("long").alias("doc_id"), "text").limit(1)
    docs = docs.unionByName(benchmark, allowMissingColumns=True)
    both = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = stage(spark, both, tables).select(F.col("doc_id").isNull().alias("unknown")).groupBy("unknown").count()
    counts = {r["unknown"]: r["count"] for r in kept.collect()}
    assert counts[True] == counts[False] < docs.count()
