"""Jobs over the tables of a folder; each returns digests or decisions of one operator."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import (byte_pairs, centroids, decontaminate, embedding_dedup, html_text, manifest, ngram_model,
                           packing, quality, simhash, substring_dedup, toxicity, url_filter)
from gaugeflow.sources import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOXIC_FROM = 0.3
GOOD_FROM = 0.5
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, tables, "documents"))
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_copies(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well the other documents predict the words of each document."""
    return ngram_model.backoff_scores(read_table(spark, tables, "documents"))


def token_digests(spark: SparkSession, tables: str, rank_file: str | None = None) -> DataFrame:
    """Token counts, and digests of the tokens and of what they decode to."""
    rank_file = rank_file or default_rank_file()
    encoded = byte_pairs.encode(read_table(spark, tables, "documents"), rank_file)
    return digests(byte_pairs.decode(encoded, rank_file))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def digests(decoded: DataFrame) -> DataFrame:
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, with its source as the host and its language as the path."""
    found = quality.quality_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"),
                                   host=F.col("source"), path=F.col("lang"))
    return found.withColumn("kept", F.col("score") >= GOOD_FROM)


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near copies among the embeddings of each label."""
    return embedding_dedup.near_vectors(read_table(spark, tables, "embeddings"), threshold=0.93)


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that benchmark items hold too, and whether they spoil it."""
    found = decontaminate.benchmark_hits(read_table(spark, tables, "documents"),
                                         read_table(spark, tables, "benchmark"))
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def contaminated() -> Column:
    """At least a twentieth of the words, and at least one, stem from a benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules or else by the model they train."""
    found = url_filter.judge_urls(read_table(spark, tables, "pages"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.main_text(read_table(spark, tables, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out quarter."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").where(~held_out())
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences")


def held_out() -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle proof of every document, and whether it exposes a change of a third of them.

    The change puts the capitals A-Z of a text in lower case.  It is made in the rows
    that are verified, never in the table.
    """
    docs = read_table(spark, tables, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0

    def leaf(text: Column) -> Column:
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    found = manifest.manifest(docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"),
                                          F.when(chosen, leaf(lower)).alias("changed")), "lang", "doc_id")
    return (found.withColumn("folded_root", manifest.folded(F.coalesce("changed", "leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def packed_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 4096 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = packing.token_pieces(read_table(spark, tables, "documents"), tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest of eight centroids for every embedding, after ten rounds."""
    found = centroids.clusters(read_table(spark, tables, "embeddings"), k=8, rounds=10)
    components = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(components, 256).alias("centroid_sha256"))
