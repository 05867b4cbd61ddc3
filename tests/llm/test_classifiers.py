"""Held-out accuracy of the toxicity and quality models, and their odd cases."""

import os

from pyspark.sql import functions as F

from gaugeflow.llm import jobs, quality, toxicity
from tests.conftest import data_root


def tables(name="sf0.1"):
    return os.path.join(data_root(), name)


def test_toxicity_of_held_out_documents(spark):
    labels = spark.read.parquet(tables() + "/labels.parquet")
    found = jobs.toxic_documents(spark, tables()).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    # about 2% of the labels are wrong
    assert counts[1, 1] > 3 * counts[1, 0]
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]


def test_offending_sentence_is_located():
    weights = {b"scum": 9.0}
    score, found = toxicity.document_score("Nice day. You Scum, é! Bye.".encode(), weights, -6.0, 0.0)
    assert score > 0.9 and [s["text"] for s in found] == ["You Scum, é"]


def test_quality_of_unseen_labels(spark):
    docs, labels = (spark.read.parquet(f"{tables()}/{name}.parquet") for name in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = quality.quality_scores(docs, labels.where(~held), F.col("source"), F.col("lang"))
    right = found.join(labels.where(held), "doc_id").agg(
        F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_sparse_sites_lean_on_their_host(spark):
    rows = [(k, host, path, share) for k, (host, path, share) in enumerate(
        [("good", "a", 0.9)] * 50 + [("good", "b", 0.1)] + [("bad", "a", 0.2)] * 50 + [("rare", "a", 0.0)])]
    scored = spark.createDataFrame([(k, h, p, s + 0.001 * (k % 7)) for k, h, p, s in rows],
                                   "doc_id long, host string, path string, evidence double")
    found = {(r.host, r.path): r for r in quality.site_shares(scored).collect()}
    assert found["good", "a"].path_share > 0.85 and found["bad", "a"].path_share < 0.25
    assert found["good", "b"].path_share > 0.1 and found["rare", "a"].host_share > 0.0
