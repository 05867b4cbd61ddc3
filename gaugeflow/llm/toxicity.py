"""Toxicity scores by multiple-instance learning.

Only whole documents are labelled, but offence sits in single sentences.  A
sentence's probability is a logistic function of its words, and a document's is
the noisy-or of its sentences: one toxic sentence is enough.  Weights are trained
on the document labels, with a small leak for labels that no sentence explains.
The sentence probabilities then locate what is offensive.

The model is fitted on at most ``max_examples`` labelled documents, in one task;
every document is scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.text import WORD_BYTES, id_and_bytes

MAX_EXAMPLES = 20_000
MIN_Z = 7
OFFENSIVE = 0.5
LINE = ord("\n")
#: Like WORD_BYTES, but sentence ends become line feeds.
SENTENCE_BYTES = bytes(LINE if b in b".!?\n\r" else WORD_BYTES[b] for b in range(256))
BIAS, LEAK = "", " "
SENTENCES = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))
SCORED = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("sentences", SENTENCES)])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> dict[str, float]:
    """Word weights learned from labelled documents.

    ``labels`` has the id and a 0/1 label; rows with a null in either are left
    out.  Above ``max_examples`` labelled documents, the ones with the smallest
    hashes of their ids are used.  Without labels of both kinds, every document
    gets the share of toxic labels (zero if there are none).
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = (id_and_bytes(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
                .select("doc_id", "text", "label"))
    weights = examples.groupBy().applyInPandas(fit, "word string, weight double").collect()
    return {row.word: row.weight for row in weights}


def score(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Returns ``doc_id``, ``score`` (0 to 1) and ``sentences``, the offending ones with their scores.

    Null and empty texts have no sentences and get the leak alone.  An empty
    table gives no rows.
    """
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {word.encode(): weight for word, weight in weights.items() if word not in (BIAS, LEAK)}
        bias, leak = weights.get(BIAS, -np.inf), weights.get(LEAK, 0.0)
        for batch in batches:
            scores, found = [], []
            for text in batch["text"].to_pylist():
                total, offending = document_score(text, words, bias, leak)
                scores.append(total)
                found.append(offending)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()),
                                              pa.array(found, SENTENCES)], schema=SCORED)

    return id_and_bytes(docs, id_col, text_col).mapInArrow(
        score_batches, "doc_id long, score double, sentences array<struct<text:string,score:double>>")


def document_score(text: bytes, words: dict[bytes, float], bias: float, leak: float) -> tuple[float, list]:
    """The noisy-or over all sentences, and the sentences that are offensive by themselves."""
    plain = sigmoid(bias)
    clean, offending, start = 1 - leak, [], 0
    known = words.keys()
    for sentence in text.translate(SENTENCE_BYTES).split(b"\n"):
        stop = start + len(sentence)
        tokens = sentence.split()
        if tokens:
            found = known & set(tokens)
            chance = sigmoid(bias + sum(words[word] for word in sorted(found))) if found else plain
            clean *= 1 - chance
            if chance >= OFFENSIVE:
                offending.append({"text": text[start:stop].decode(errors="replace").strip(), "score": chance})
        start = stop + 1
    return 1 - clean, offending


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-min(max(x, -700.0), 700.0))))


def fit(examples: pd.DataFrame) -> pd.DataFrame:
    """Chooses the telling words and trains their weights."""
    labels = examples["label"].to_numpy() > 0
    if labels.all() or not labels.any():
        return pd.DataFrame({"word": [BIAS, LEAK], "weight": [-np.inf, float(labels.mean())]})
    examples = examples.sort_values("doc_id", kind="stable").drop_duplicates("text")
    labels = examples["label"].to_numpy() > 0
    words = telling_words(examples["text"], labels)
    index = {word: k for k, word in enumerate(words)}
    # cells: one per telling word in a sentence; a sentence without any has the bias alone
    cells, owners, plain = [], [], np.zeros(len(labels))
    for k, text in enumerate(examples["text"]):
        for sentence in text.translate(SENTENCE_BYTES).split(b"\n"):
            if tokens := set(sentence.split()):
                if found := index.keys() & tokens:
                    cells += [(len(owners), index[word]) for word in found]
                    owners.append(k)
                else:
                    plain[k] += 1
    weights, bias, leak = ascend(np.array(cells, np.int64).reshape(-1, 2), np.array(owners, np.int64),
                                 plain, labels, len(words))
    return pd.DataFrame({"word": [BIAS, LEAK, *(word.decode(errors="replace") for word in words)],
                         "weight": [bias, leak, *weights]})


def telling_words(texts: pd.Series, labels: np.ndarray) -> list[bytes]:
    """Words whose documents are toxic far more, or far less, often than others."""
    counts = {True: Counter(), False: Counter()}
    for text, label in zip(texts, labels, strict=True):
        counts[bool(label)].update(set(text.translate(WORD_BYTES).split()))
    share = labels.mean()
    found = []
    for word in counts[True].keys() | counts[False].keys():
        toxic, n = counts[True][word], counts[True][word] + counts[False][word]
        z = (toxic - n * share) / np.sqrt(n * share * (1 - share))
        # an offensive word makes at least half of its documents toxic, and hardly by chance
        if 2 * toxic >= n and z >= MIN_Z:
            found.append((-z, word))
    return [word for _, word in sorted(found)]


def ascend(cells: np.ndarray, owners: np.ndarray, plain: np.ndarray, labels: np.ndarray, n_words: int,
           steps: int = 400, rate: float = 0.05, shrink: float = 1.0) -> tuple[np.ndarray, float, float]:
    """Gradient ascent (Adam) on the penalised likelihood of the noisy-or model."""
    # parameters: the weights, the sentence bias and the logit of the leak
    values = np.concatenate([np.zeros(n_words), [-6.0, -4.0]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n = len(labels)

    def logistic(x):
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    for step in range(1, steps + 1):
        score = values[-2] + np.bincount(cells[:, 0], values[cells[:, 1]], len(owners))
        chance, base, leak = logistic(score), logistic(values[-2]), logistic(values[-1])
        clean = (np.bincount(owners, np.log1p(-chance), n) + plain * np.log1p(-base) + np.log1p(-leak))
        toxic = np.maximum(-np.expm1(clean), 1e-12)
        pull = np.where(labels, np.exp(clean) / toxic, -1.0)
        by_sentence = pull[owners] * chance
        slope = np.concatenate([
            np.bincount(cells[:, 1], by_sentence[cells[:, 0]], n_words) - shrink * 0.1 * values[:-2],
            [by_sentence.sum() + (pull * plain).sum() * base, pull.sum() * leak]])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return values[:-2], float(values[-2]), float(logistic(values[-1]))
