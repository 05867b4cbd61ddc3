"""Subscription filter, payload unpivot and reject rules for incoming messages.

A message is stored whole or not at all: either every ``metric:value`` pair of
its payload becomes a cell-log row, or the message goes to the reject table
with the first rule it breaks.  Repeated deliveries (rows repeating a ``seq``)
are one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gaugeflow.functions.payload import (SECONDS_PER_DAY, before_first_colon,
                                         classify_columns, clean_payload, family_of,
                                         message_fields, payload_fields, second_part)
from gaugeflow.functions.topics import (TooManyPatterns, enabled_patterns, matching_topics,
                                        topic_predicate)


def with_declared(df: DataFrame, family: str, families) -> tuple[DataFrame, object]:
    """``df`` and what tells whether its ``family`` column is declared.

    ``families`` is the table of declared families, or a list of their names.

    For a list that is the list; for a table, ``df`` gains a boolean
    ``_declared`` column from a left join (adaptive execution splits a heavy
    family) and that column is returned.
    """
    if not isinstance(families, DataFrame):
        return df, families
    table = (families.where(F.col("family").isNotNull())
             .select(F.col("family").alias("_declared_family")).distinct()
             .withColumn("_declared", F.lit(True)))
    joined = df.join(table, df[family] == table["_declared_family"], "left")
    return joined.drop("_declared_family"), F.col("_declared")


def topic_filter(messages: DataFrame, patterns: list[str]) -> DataFrame:
    """Messages whose topic matches one of the enabled ``patterns``.

    A narrow filter; no shuffle and no join against the subscription table.
    """
    return messages.where(topic_predicate(F.col("topic"), patterns))


def subscribed_messages(messages: DataFrame, filters: DataFrame) -> DataFrame:
    """One row per subscribed ``seq`` (repeated deliveries collapse)."""
    return unique_messages(topic_filter_table(messages, filters))


def topic_filter_table(messages: DataFrame, filters: DataFrame) -> DataFrame:
    """Messages whose topic matches an enabled row of ``filters``.

    A subscription list of ordinary size is compiled into one predicate.  A
    list too long for a plan is matched by joins instead: distinct topics
    against pattern keys, then the messages against the matching topics (a
    left-semi join that adaptive execution can split for a heavy topic).
    """
    try:
        return topic_filter(messages, enabled_patterns(filters))
    except TooManyPatterns:
        topics = matching_topics(messages.select("topic"), filters)
        return messages.join(topics, "topic", "left_semi")


def unique_messages(messages: DataFrame) -> DataFrame:
    """Collapse repeated deliveries.

    Copies of a ``seq`` are equal row for row, so a plain ``distinct`` is
    exact; it aggregates map-side first, which also folds a heavily repeated
    message before the shuffle.
    """
    return messages.distinct()


def classified(messages: DataFrame, families) -> DataFrame:
    """Adds ``_ts``, ``_family``, ``_sensor``, ``_reason`` and ``_clean`` columns.

    The cleaned payload is computed once in its own projection so the rules
    below share it.
    """
    cleaned = messages.select("*", clean_payload(F.col("payload")).alias("_clean"))
    cleaned, declared = with_declared(
        cleaned.withColumn("_family_key", family_of(F.col("_clean"))), "_family_key", families)
    parts = classify_columns(F.col("_clean"), declared)
    out = cleaned.select("*", *[parts[k].alias("_" + k) for k in
                                ("ts", "family", "sensor", "reason")])
    return out.drop("_family_key", "_declared")


def with_fields(checked: DataFrame) -> DataFrame:
    """Adds what ``parse_messages`` needs to messages of which only ``_reason`` was kept."""
    cleaned = checked.select("*", clean_payload(F.col("payload")).alias("_clean"))
    fields = message_fields(F.col("_clean"))
    return cleaned.select("*", *[column.alias("_" + name) for name, column in fields.items()])


def parse_messages(classified_messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unpivot storable messages into one cell-log row per metric pair.

    ``pos`` is the 0-based field position of the pair (the first pair is 2),
    ``qualifier`` is ``<sensor>-<metric>`` and ``day`` is ``ts div 86400``.
    """
    keep = list(keep or [])
    # Exploding a null array yields no row, so rejected messages drop out
    # without a Filter; a Filter on the reason would be pushed below the
    # de-duplicating shuffle and evaluate the payload rules twice.
    pairs_of = F.when(F.col("_reason").isNull(),
                      F.slice(payload_fields(F.col("_clean")), 3, F.lit(1 << 30)))
    pairs = classified_messages.select(
        *keep, "seq", F.col("_ts").alias("ts"), F.col("_family").alias("family"),
        F.col("_sensor").alias("sensor"),
        F.posexplode(pairs_of).alias("i", "field"))
    return pairs.select(
        *keep, "seq",
        (F.col("i") + 2).cast("int").alias("pos"),
        "ts", "family",
        F.concat("sensor", F.lit("-"), before_first_colon(F.col("field"))).alias("qualifier"),
        second_part(F.col("field")).alias("raw"),
        F.expr(f"ts div {SECONDS_PER_DAY}").alias("day"))


def reject_messages(classified_messages: DataFrame) -> DataFrame:
    """Unstorable messages with the first rule each one breaks."""
    return (classified_messages.where(F.col("_reason").isNotNull())
            .select("seq", "payload", F.col("_reason").alias("reason")))


def archive_lines(messages: DataFrame) -> DataFrame:
    """Payload text of each message, one ``value`` per message; nulls skipped."""
    return messages.where(F.col("payload").isNotNull()).select(
        F.col("payload").alias("value"))
