"""URL filter: host and path rules first, a character language model for the rest.

URLs that a rule allows and URLs that a rule blocks train one Markov model each.
Contexts are up to three characters long; a sparse context leans on the next
shorter one (Witten-Bell smoothing).  A URL that no rule fits is judged by the
difference of its two log-likelihoods per character, against a limit set where
the two kinds of held-back URLs part best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: a-z, then the signs of URLs; digits share one symbol, as do all other characters.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz-./_"
DIGIT, OTHER, SIZE = len(SYMBOLS), len(SYMBOLS) + 1, 32
ORDER = 4
BINS_PER_UNIT = 100
CODES = np.array([SYMBOLS.find(chr(b)) if chr(b) in SYMBOLS else DIGIT if 48 <= b <= 57 else OTHER
                  for b in range(256)])
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Returns ``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` for every URL.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its host
    and all subdomains where the path starts with the rule's; the longest wins.
    A null URL, or one without ``://``, has an empty host and path.  Empty URLs
    score zero.  If the rules give examples of one kind only, or none, the model
    allows everything.  An empty table gives no rows.
    """
    rest = after_scheme(F.col(url_col))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), host_of(F.col(url_col)).alias("host"),
                        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))
    rows = rows.withColumn("rule", fitting_rule(rules))
    known = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        known = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(known)
    rows = rows.withColumn("known", known)

    examples = rows.where("known is not null").select(
        F.concat("host", "path").alias("url"), (F.col("known") == "allow").alias("allow"),
        (F.pmod(F.xxhash64("page_id"), F.lit(4)) == 0).alias("held"))
    table = likelihood_table(examples.where("not held"))
    limit = best_limit(examples.where("held").select("allow", url_score(table)("url").alias("score")))
    return rows.withColumn("score", url_score(table)(F.concat("host", "path"))).select(
        "page_id", "host", "path", "rule", "score",
        F.coalesce("known", F.when(F.col("score") < limit, "block").otherwise("allow")).alias("verdict"))


def after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows ``://``, up to the path, query or fragment, with A-Z in lower case."""
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def fitting_rule(rules: dict[str, str]) -> Column:
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                           & F.col("path").startswith(slash + path), rule))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def contexts(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each character, a number for it and the three before it, and the URL it belongs to."""
    data = [url.lower().encode() for url in urls]
    sizes = np.array([len(url) for url in data], np.int64)
    pad = bytes(ORDER - 1)
    codes = CODES[np.frombuffer(b"".join(pad + url for url in data), np.uint8)]
    owners = np.repeat(np.arange(len(data)), sizes + ORDER - 1)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1, sizes + ORDER - 1)
    grams = np.zeros(max(0, len(codes) - ORDER + 1), np.int64)
    for k in range(ORDER):
        grams = grams * SIZE + codes[k:k + len(grams)]
    use = place[ORDER - 1:] >= ORDER - 1
    return grams[use], owners[ORDER - 1:][use]


def likelihood_table(examples: DataFrame) -> np.ndarray | None:
    """Log-likelihood differences of all character sequences; at most ``SIZE ** ORDER`` numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, owners = contexts(batch["url"].to_pylist())
            allow = np.array(batch["allow"].to_pylist(), bool)[owners]
            keys, n = np.unique(grams * 2 + allow, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["gram", "n"])

    found = (examples.select("url", "allow").mapInArrow(count, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((SIZE**ORDER, 2))
    counts[found["gram"] // 2, found["gram"] % 2] = found["n"]
    if not counts.sum(axis=0).all():
        return None
    blocked, allowed = (np.log(smoothed(counts[:, k].reshape((SIZE,) * ORDER))) for k in (0, 1))
    return (allowed - blocked).astype(np.float32).ravel()


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Chance of the last character after the others, leaning on shorter contexts."""
    shorter = smoothed(counts.sum(axis=0)) if counts.ndim > 1 else np.full(SIZE, 1 / SIZE)
    kinds = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + kinds * shorter) / (counts.sum(axis=-1, keepdims=True) + kinds)


def url_score(table: np.ndarray | None):
    """A column function: mean log-likelihood difference per character."""
    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        if table is None:
            return pd.Series(np.zeros(len(urls)))
        grams, owners = contexts(urls.tolist())
        sizes = np.bincount(owners, minlength=len(urls))
        return pd.Series(np.bincount(owners, table[grams], len(urls)) / np.maximum(sizes, 1))

    return score


def best_limit(scores: DataFrame) -> float:
    """The score that parts allowed from blocked URLs with the smallest sum of error rates."""
    bins = F.round(F.col("score") * BINS_PER_UNIT).cast("int").alias("bin")
    found = (scores.groupBy(bins).agg(F.sum(F.col("allow").cast("long")).alias("allowed"),
                                      F.count(F.lit(1)).alias("n")).toPandas().sort_values("bin"))
    allowed, blocked = found["allowed"].to_numpy(float), (found["n"] - found["allowed"]).to_numpy(float)
    if not allowed.sum() or not blocked.sum():
        return -np.inf
    # errors of blocking everything up to and including each bin
    errors = np.cumsum(allowed) / allowed.sum() + 1 - np.cumsum(blocked) / blocked.sum()
    return float((found["bin"].to_numpy()[np.argmin(errors)] + 0.5) / BINS_PER_UNIT)
