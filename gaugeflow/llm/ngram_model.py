"""Stupid-backoff language-model scores of a corpus against itself.

Every document is scored by the n-gram counts of all other documents: its own
n-grams are taken off the counts first.  Otherwise no n-gram would ever be
unseen.  The count tables are partitioned by hash.  Each block of documents
sends every distinct n-gram once with its count, and the totals come back in the
same order, so neither n-grams nor document ids travel with them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gaugeflow.llm.blocks import block_count, bucket_bits, by_bucket, number_bytes, numbers, packed, unpacked
from gaugeflow.llm.hashing import BYTE_VALUES, GOLDEN, INVERSE, mixed, powers
from gaugeflow.llm.text import SPACE, words_of

BACKOFF = 0.4
ORDER = 3
BLOCK_BYTES = 6 << 20
SLICE_BYTES = 1 << 18
MESSAGE = "bucket int, block int, data binary, counts binary"
ANSWER = "block int, bucket int, data binary"
TOTAL = np.uint64(0)
#: Hashes of n-grams keep 56 bits: a byte less to send, and among a billion n-grams one in 70 million is mistaken.
KEY_BITS = np.uint64(2**64 - 2**8)


def backoff_scores(docs: DataFrame, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Returns ``doc_id``, ``n_words`` and ``score``, the mean log10 score of a word.

    A word scores the share of its context's occurrences that it follows.  If no
    other document has the n-gram, the next shorter context counts, times
    ``BACKOFF``; a word that no other document has counts as seen once.  Documents
    without words have a null score.  An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").cast("string").alias("doc_id"),
                       compressed_words(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text"))
    blocks = block_count(docs, text_col, block_bytes)
    bits = bucket_bits(blocks)
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
             .repartition(blocks, "block"))

    def send(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, counts = block_counts(pdf, order)
        return packed(int(pdf["block"].iloc[0]), keys, bits, counts=counts)

    def score(pdf: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        grams = list(documents(pdf, order))
        levels = [level for own in grams for level in own]
        _, place = np.unique(np.concatenate(levels), return_inverse=True)
        # the answers follow the sorted keys, after the total of all words
        totals = np.concatenate([numbers(data) for data in by_bucket(answers)]).astype(np.int64)
        corpus = iter(np.split(totals[1:][place], np.cumsum([len(level) for level in levels])[:-1]))
        scores = [document_score(own, [next(corpus) for _ in own], int(totals[0])) for own in grams]
        sizes, means = zip(*scores, strict=True)
        return pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "n_words": np.array(sizes, np.int64),
                             "score": np.array(means, float)})

    by_block = dealt.groupBy("block")
    totals = by_block.applyInPandas(send, MESSAGE).groupBy("bucket").applyInPandas(add_up, ANSWER)
    found = by_block.cogroup(totals.groupBy("block")).applyInPandas(
        score, "doc_id string, n_words long, score double")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words",
                        F.when(F.col("n_words") > 0, F.col("score")).alias("score"))


@F.pandas_udf(BinaryType())
def compressed_words(texts: pd.Series) -> pd.Series:
    """The words of each text, compressed for the way to its block."""
    return texts.map(lambda text: zlib.compress(b" ".join(words_of(text)), 1))


def documents(pdf: pd.DataFrame, order: int):
    """Per document, the hashes of its 1- to ``order``-grams, by the word that ends them."""
    texts = [zlib.decompress(data) for data in pdf["text"]]
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) < SLICE_BYTES):
            size += len(texts[stop])
            stop += 1
        joined = b"".join(b" %b " % text for text in texts[start:stop])
        words, starts = word_hashes(np.frombuffer(joined, np.uint8))
        edges = np.searchsorted(starts, np.cumsum([0, *(len(text) + 2 for text in texts[start:stop])]))
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            grams = [words[low:high]]
            for n in range(2, order + 1):
                grams.append(mixed(grams[-1][:-1] * np.uint64(GOLDEN) + words[low + n - 1:high]))
            yield [level & KEY_BITS for level in grams]
        start = stop


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of all words between spaces."""
    edges = np.flatnonzero(np.diff((text != SPACE).view(np.int8), prepend=0, append=0))
    starts, stops = edges[::2], edges[1::2]
    size = 1 << len(text).bit_length()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[text] * powers(GOLDEN, size)[:len(text)], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * powers(INVERSE, size)[starts]), starts


def block_counts(pdf: pd.DataFrame, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a block and their counts; the key ``TOTAL`` counts all words."""
    found = [np.zeros(0, np.uint64)]
    n_words = 0
    for grams in documents(pdf, order):
        found += grams
        n_words += len(grams[0])
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    return np.concatenate([[TOTAL], keys]), np.concatenate([[n_words], counts])


def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
    """The count of every n-gram over all blocks."""
    pdf, keys, sizes = unpacked(pdf)
    counts = np.concatenate([numbers(data) for data in pdf["counts"]])
    _, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, counts).astype(np.int64)[place]
    parts = np.split(totals, np.cumsum(sizes)[:-1])
    return pd.DataFrame({"block": pdf["block"].to_numpy(), "bucket": pdf["bucket"].to_numpy(),
                         "data": [number_bytes(part) for part in parts]})


def document_score(grams: list[np.ndarray], corpus: list[np.ndarray], n_words: int) -> tuple[int, float]:
    """Number of words and their mean log10 score, by the counts of the other documents.

    ``corpus`` holds the count of each n-gram in all documents, and ``n_words`` their words.
    """
    n = len(grams[0])
    if not n:
        return 0, 0.0
    others = []
    for level, counts in zip(grams, corpus, strict=True):
        _, place, own = np.unique(level, return_inverse=True, return_counts=True)
        others.append(counts - own[place])
    rest = max(n_words - n, 1)
    scores = np.maximum(others[0], 1) / rest
    for k in range(1, len(grams)):
        # words from the k-th on have a context of k words
        context, seen = others[k - 1][:-1], others[k]
        longer = BACKOFF * scores[k:]
        known = seen > 0
        longer[known] = seen[known] / context[known]
        scores = np.concatenate([scores[:k], longer])
    return n, float(np.log10(scores).mean())
