"""Quality scores from a document classifier and the record of a document's site.

The classifier reads the form of a text: line and word repetition, signs,
capitals, lengths.  Its evidence is pooled by host and by path within the host.
A site with few documents says little by itself, so its mean is shrunk: a path
towards its host, a host towards the whole corpus.  How strongly is estimated
from how much sites differ (empirical Bayes).  A document's score joins its own
evidence with what its path adds to the corpus average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import small_side, stored
from gaugeflow.llm.text import id_and_bytes, words_of

MAX_EXAMPLES = 20_000
N_FEATURES = 9
CAPITALS = bytes(range(65, 91))
SIGNS = b"!|#*=<>{}[]_~^$%&@\\/+"


def quality_scores(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Returns ``doc_id``, ``evidence``, ``host_share``, ``path_share`` and ``score`` for every document.

    ``evidence`` is the classifier's probability of good quality, the shares are
    the shrunken means of host and path, and ``score`` joins them.  ``labels``
    has the id and a 0/1 label; above ``max_examples`` labelled documents, the ones
    with the smallest hashes of their ids are used.  Documents without a host or
    path form a site of their own.  Without labels every score is a half.  Null
    and empty texts are scored like any other; an empty table gives no rows.
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    sites = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    examples = (id_and_bytes(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
                .mapInArrow(measure_examples, "label int, features array<double>").toPandas())
    model = fit(np.array(examples["features"].tolist(), float).reshape(-1, N_FEATURES),
                examples["label"].to_numpy(float))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        values = np.array([features(text.encode()) for text in texts], float).reshape(-1, N_FEATURES)
        return pd.Series(chance(values, model))

    scored = stored(sites.select("doc_id", "host", "path", evidence("text").alias("evidence")))
    shares = small_side(stored(site_shares(scored)))
    own, site, average = (log_odds(F.col(name)) for name in ("evidence", "path_share", "average"))
    return (scored.join(shares, ["host", "path"])
            .select("doc_id", "evidence", "host_share", "path_share",
                    (1 / (1 + F.exp(-(own + site - average)))).alias("score")))


def log_odds(share: Column) -> Column:
    inside = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def site_shares(scored: DataFrame) -> DataFrame:
    """Shrunken means of ``evidence`` per host and path, and the corpus average."""
    paths = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total"),
                                               F.sum(F.col("evidence") ** 2).alias("squares"))
    hosts = paths.groupBy("host").agg(*(F.sum(name).alias(f"host_{name}") for name in ("n", "total", "squares")))
    whole = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_total").alias("total")).first()
    average = (whole.total or 0.0) / (whole.n or 1)
    host_weight = prior_weight(hosts, "host_n", "host_total", "host_squares", F.lit(average))
    hosts = hosts.withColumn("host_share", (F.col("host_total") + host_weight * average) / (F.col("host_n") + host_weight))
    both = paths.join(hosts, "host")
    path_weight = prior_weight(both, "n", "total", "squares", F.col("host_total") / F.col("host_n"))
    share = (F.col("total") + path_weight * F.col("host_share")) / (F.col("n") + path_weight)
    return both.select("host", "path", "host_share", share.alias("path_share"), F.lit(average).alias("average"))


def prior_weight(groups: DataFrame, n: str, total: str, squares: str, centre: Column) -> float:
    """How many documents the prior counts for: variance within sites over variance between them.

    Method of moments.  The spread of site means around their centre holds the
    variance between sites and the sampling error of each mean.
    """
    mean = F.col(total) / F.col(n)
    found = groups.agg(F.sum(F.col(squares) - F.col(total) * mean).alias("within"), F.sum(n).alias("n"),
                       F.count(F.lit(1)).alias("groups"),
                       F.sum(F.col(n) * (mean - centre) ** 2).alias("spread")).first()
    if not found.n or found.n <= found.groups:
        return 1.0
    within = max(found.within / (found.n - found.groups), 1e-9)
    between = max((found.spread - found.groups * within) / found.n, within * 1e-4)
    return within / between


def measure_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [features(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(values, pa.list_(pa.float64()))],
                                         ["label", "features"])


def features(text: bytes) -> list[float]:
    """Measures of form that do not depend on the language."""
    words, lines = words_of(text), text.split(b"\n")
    size, n = max(len(text), 1), max(len(words), 1)
    distinct = len(set(words))
    return [float(np.log1p(len(words))), len(b"".join(words)) / n, distinct / n,
            float(np.log1p(distinct) / np.log1p(n)), len(set(lines)) / len(lines),
            (size - len(text.translate(None, CAPITALS))) / size, (size - len(text.translate(None, SIGNS))) / size,
            (size - len(text.translate(None, b"0123456789"))) / size, text.count(b".") / n]


def fit(values: np.ndarray, labels: np.ndarray, shrink: float = 1e-2, steps: int = 50) -> tuple[np.ndarray, ...]:
    """Logistic regression on scaled features, their squares included, by Newton steps."""
    if not len(values):
        return np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(2 * N_FEATURES + 1)
    mean, scale = values.mean(axis=0), values.std(axis=0) + 1e-9
    rows = expanded(values, mean, scale)
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - guess) / len(rows) - shrink * weights
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows / len(rows) + shrink * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return mean, scale, weights


def expanded(values: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    scaled = np.clip((values - mean) / scale, -8, 8)
    return np.hstack([scaled, scaled**2, np.ones((len(values), 1))])


def chance(values: np.ndarray, model: tuple[np.ndarray, ...]) -> np.ndarray:
    mean, scale, weights = model
    return 1 / (1 + np.exp(-np.clip(expanded(values, mean, scale) @ weights, -30, 30)))
