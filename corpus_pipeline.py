"""Cleans a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, decides anew on
those alone, and returns the columns of ``documents``; the last one returns
tokens.  ``run`` writes each result to the shared folder before the next stage
reads it.

Stages decide on rows, not on ids, so that documents without an id or with a
repeated one are judged like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import byte_pairs, decontaminate, jobs, simhash, substring_dedup, toxicity
from gaugeflow.llm.graph import spread_join
from gaugeflow.llm.storage import stored
from gaugeflow.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents whose toxicity reaches the limit."""
    labels = read_table(spark, sf_dir, "labels").where(~jobs.held_out())
    scored = toxicity.score(keyed(docs), toxicity.train(docs, labels), id_col="row_key")
    return without(docs, scored.where(F.col("score") >= jobs.TOXIC_FROM))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the smallest id, if any has one."""
    rows = keyed(docs)
    found = simhash.near_copies(rows, id_col="row_key").groupBy(F.col("doc_id").alias("row_key")).agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("copies"))
    members = stored(found.join(rows.select("row_key", "doc_id").distinct(), "row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key"))["row_key"]
    groups = members.groupBy("component_id").agg(first.alias("first"))
    later = spread_join(members, groups, ["component_id"], "row_key").where("row_key <> first")
    kept = without(docs, later.select(F.col("row_key").alias("doc_id")))
    # rows that are equal in every column have one key
    repeated = members.where("copies > 1").select(F.col("row_key").alias("doc_id"))
    if repeated.isEmpty():
        return kept
    again = keyed(kept).join(repeated.select(F.col("doc_id").alias("row_key")), "row_key", "left_semi")
    return without(kept, repeated).unionByName(again.dropDuplicates(["row_key"]).select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the passages that an earlier document holds; drops documents of which nothing is left.

    A cut may fall inside a character; its remaining bytes go too.  Documents
    without an id come last.  They do not cut each other, and neither do those with
    one id.
    """
    marked = docs.withColumn("absent", F.col("text").isNull())
    others = tuple(name for name in marked.columns if name not in ("doc_id", "text"))
    found = substring_dedup.remove_repeated_passages(marked, others=others)
    cut = F.size("spans") > 0
    text = F.when(cut, valid_text(F.col("kept"))).when(~F.col("absent"), F.col("kept").cast("string"))
    return (found.withColumn("text", text).where(~cut | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage worth a twentieth of their words."""
    found = decontaminate.benchmark_hits(keyed(docs), read_table(spark, sf_dir, "benchmark"), id_col="row_key")
    return without(docs, found.where(jobs.contaminated()))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    rank_file = jobs.default_rank_file()
    decoded = byte_pairs.decode(byte_pairs.encode(docs, rank_file), rank_file)
    return decoded.select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"),
                          F.decode("decoded", "UTF-8").alias("text"))


def keyed(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``, a hash of the whole row that is never null."""
    nulls = [F.col(name).isNull() for name in docs.columns]
    return docs.withColumn("row_key", F.xxhash64(*docs.columns, *nulls))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row keys are not among the ``doc_id`` of the rejected."""
    keys = rejected.select(F.col("doc_id").alias("row_key"))
    return keyed(docs).join(keys, "row_key", "left_anti").select(*docs.columns)


def valid_text(data: Column) -> Column:
    """Text from bytes, without the parts of characters that a cut left behind."""
    return F.regexp_replace(F.make_valid_utf8(data.cast("string")), "\ufffd", "")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
