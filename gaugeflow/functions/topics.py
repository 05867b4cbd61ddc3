"""Matching broker topics against subscription patterns.

Topics and patterns are split on '/'.  '+' matches exactly one level, a final
'#' matches its parent level and every level below, other levels must be equal
(case-sensitive) and a null topic matches nothing.

Patterns are grouped by their shape (number of levels, '+' positions, final
'#').  One shape becomes one hash-set membership test on the topic's literal
levels, so the predicate stays a single narrow filter however many patterns
share a shape, and it never needs a join against the message table.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, functions as F

# Patterns compiled into one predicate at most; longer lists are matched by
# joins (see :func:`matching_topics`).
MAX_PATTERNS = 10_000


class TooManyPatterns(ValueError):
    """The subscription list is too long to compile into one predicate."""


def _shape(pattern: str):
    levels = pattern.split("/")
    multi = levels[-1] == "#"
    body = levels[:-1] if multi else levels
    wild = tuple(i for i, level in enumerate(body) if level == "+")
    literal = tuple(level for level in body if level != "+")
    return (len(body), multi, wild), literal


def topic_predicate(topic: Column, patterns: list[str]) -> Column:
    """A boolean column: does ``topic`` match any of ``patterns``?"""
    groups: dict = defaultdict(set)
    for pattern in patterns:
        shape, literal = _shape(pattern)
        groups[shape].add("/".join(literal))
    levels = F.split(topic, "/", -1)
    n = F.size(levels)
    tests = []
    # patterns without '+' go first: they are tested on the text, which need not be split
    for (length, multi, wild), keys in sorted(groups.items(), key=lambda group: (len(group[0][2]), group[0])):
        size_ok = (n >= length) if multi else (n == length)
        literal_pos = [i for i in range(length) if i not in wild]
        if length and not wild:
            text = F.substring_index(topic, "/", length) if multi else topic
            tests.append(text.isin(sorted(keys)))
        elif literal_pos:
            key = F.concat_ws("/", *[F.get(levels, i) for i in literal_pos])
            tests.append(size_ok & key.isin(sorted(keys)))
        else:
            tests.append(size_ok)
    if not tests:
        return F.lit(False)
    predicate = tests[0]
    for test in tests[1:]:
        predicate = predicate | test
    return topic.isNotNull() & F.coalesce(predicate, F.lit(False))


def enabled_patterns(filters: DataFrame) -> list[str]:
    """The distinct patterns of enabled subscriptions, with a size check."""
    rows = (filters.where(F.col("enabled")).select("pattern").distinct()
            .limit(MAX_PATTERNS + 1).collect())
    if len(rows) > MAX_PATTERNS:
        raise TooManyPatterns(f"more than {MAX_PATTERNS} enabled topic patterns")
    return sorted(r["pattern"] for r in rows if r["pattern"] is not None)


def _shape_columns(pattern: Column):
    """Shape and literal key of pattern text, as columns."""
    levels = F.split(pattern, "/", -1)
    multi = F.element_at(levels, -1) == "#"
    body = F.when(multi, F.slice(levels, 1, F.size(levels) - 1)).otherwise(levels)
    indexed = F.transform(body, lambda level, i: F.struct(level.alias("level"), i.alias("i")))
    wild = F.transform(F.filter(indexed, lambda x: x["level"] == "+"), lambda x: x["i"])
    literal = F.transform(F.filter(indexed, lambda x: x["level"] != "+"), lambda x: x["level"])
    shape = F.struct(F.size(body).alias("length"), multi.alias("multi"), wild.alias("wild"))
    return shape, F.array_join(literal, "/")


def matching_topics(topics: DataFrame, filters: DataFrame) -> DataFrame:
    """Distinct topics matching an enabled pattern, by equi-joins only.

    For any number of patterns: each distinct topic is keyed once per pattern
    shape (the shapes are few; they depend only on pattern depth and '+'
    positions), and the keys are joined with the patterns' literal keys.
    """
    shape, key = _shape_columns(F.col("pattern"))
    patterns = (filters.where(F.col("enabled") & F.col("pattern").isNotNull())
                .select(shape.alias("shape"), key.alias("key")).distinct())
    shapes = [r["shape"] for r in patterns.select("shape").distinct().collect()]
    if not shapes:
        return topics.limit(0).select("topic")
    levels = F.split(F.col("topic"), "/", -1)
    n = F.size(levels)
    keyed = []
    for s in shapes:
        literal_pos = [i for i in range(s["length"]) if i not in set(s["wild"])]
        fits = (n >= s["length"]) if s["multi"] else (n == s["length"])
        topic_key = F.concat_ws("/", *[F.get(levels, i) for i in literal_pos]) \
            if literal_pos else F.lit("")
        keyed.append(F.when(fits, F.struct(
            F.struct(F.lit(s["length"]).alias("length"), F.lit(s["multi"]).alias("multi"),
                     F.array(*[F.lit(i) for i in s["wild"]]).cast("array<int>").alias("wild"))
            .alias("shape"), topic_key.alias("key"))))
    candidates = (topics.where(F.col("topic").isNotNull()).select("topic").distinct()
                  .select("topic", F.explode(F.filter(F.array(*keyed), lambda x: x.isNotNull()))
                          .alias("c"))
                  .select("topic", F.col("c.shape").alias("shape"), F.col("c.key").alias("key")))
    return candidates.join(patterns, ["shape", "key"], "left_semi").select("topic").distinct()
