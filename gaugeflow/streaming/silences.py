"""Alarms for devices that stop sending, raised and cleared while messages stream in.

The state of a topic is its list of active spans: stretches in which no two
neighbouring arrivals lie further apart than the threshold.  Silences are what lies
between them.  Spans can be merged in any order, so a message that comes late
splits, shortens or removes the silence it falls into, and no message is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators import ingest as I
from gaugeflow.session import list_children, new_folder, path_exists, write_whole
from gaugeflow.streaming import ingest as SI

SPANS = "topic string, first timestamp, last timestamp"
CHANGES = "topic string, silent_since timestamp, alarm_at timestamp, back_at timestamp, change string"


def active_spans(arrivals: DataFrame, threshold_seconds: int) -> DataFrame:
    """``topic``, ``first`` and ``last`` of every active span.

    Arrivals of one topic in one window of the threshold's length belong together in
    any case.  They are folded before the shuffle, so a busy topic brings few rows.
    """
    window = F.call_function("div", F.unix_micros("received_at"), F.lit(threshold_seconds * 1_000_000))
    return merged_spans(arrivals.groupBy("topic", window.alias("window"))
                        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
                        .drop("window"), threshold_seconds)


def merged_spans(spans: DataFrame, threshold_seconds: int) -> DataFrame:
    """Joins spans of a topic that overlap or lie no further apart than the threshold."""
    in_order = Window.partitionBy("topic").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first") - F.unix_micros(reached) > threshold_seconds * 1_000_000
    number = F.sum(F.col("opens").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("opens", F.coalesce(apart, F.lit(True))).withColumn("number", number)
            .groupBy("topic", "number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("topic", "first", "last"))


def silences(spans: DataFrame, threshold_seconds: int) -> DataFrame:
    """One row per silence; ``back_at`` is null while the topic is silent.

    Now is the latest arrival of all topics.
    """
    now = spans.agg(F.max("last")).first()[0]
    back = F.lead("first").over(Window.partitionBy("topic").orderBy("first"))
    alarm = F.timestamp_micros(F.unix_micros("last") + threshold_seconds * 1_000_000)
    return (spans.select("topic", F.col("last").alias("silent_since"), alarm.alias("alarm_at"), back.alias("back_at"))
            .where(F.col("back_at").isNotNull() | (F.col("alarm_at") < F.lit(now).cast("timestamp"))))


def changed_alarms(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alarms ``raised``, ``cleared`` or ``withdrawn`` between two lists of silences.

    A late message withdraws an alarm if it shows that the silence was none, or began later.
    """
    key = ["topic", "silent_since"]
    both = (before.select(*key, F.col("alarm_at").alias("old_alarm"), F.col("back_at").alias("old_back"))
            .join(after, key, "full_outer"))
    change = (F.when(F.col("alarm_at").isNull(), "withdrawn").when(F.col("old_alarm").isNull(), "raised")
              .when(F.col("old_back").isNull() & F.col("back_at").isNotNull(), "cleared"))
    return (both.withColumn("change", change).where("change is not null")
            .select(*key, F.coalesce("alarm_at", "old_alarm").alias("alarm_at"), "back_at", "change"))


def start_silence_alarms(messages: DataFrame, subscriptions: DataFrame, output: str, checkpoint: str,
                         threshold_seconds: int, available_now: bool = False) -> StreamingQuery:
    """Keeps the active spans current and writes the alarms that each micro-batch changes.

    ``spans/batch=<id>`` under ``output`` holds the state after a micro-batch, and
    ``alarms/batch=<id>`` what it raised, cleared and withdrew.  Both are written
    once, so a repeated micro-batch adds nothing.  The state is a row per silence.
    """
    if threshold_seconds <= 0:
        raise ValueError("the threshold must be positive")
    out = output.rstrip("/")
    run = SI.checkpoint_id(messages.sparkSession, checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now, last = (f"batch={run}-{number:012d}" for number in (batch_id, batch_id - 1))
        before = (spark.read.schema(SPANS).parquet(f"{out}/spans/{last}") if batch_id
                  else spark.createDataFrame([], SPANS))
        fresh = active_spans(I.topic_filter_table(batch, subscriptions), threshold_seconds)
        write_whole(spark, f"{out}/spans/{now}",
                    merged_spans(before.unionByName(fresh), threshold_seconds).write.parquet)
        after = spark.read.schema(SPANS).parquet(f"{out}/spans/{now}")
        changes = changed_alarms(silences(before, threshold_seconds), silences(after, threshold_seconds))
        write_whole(spark, f"{out}/alarms/{now}", changes.write.parquet)

    return SI.start_query(messages.select("topic", "received_at"), "silence_alarms", checkpoint, available_now, publish)


def read_silences(spark: SparkSession, output: str, threshold_seconds: int) -> DataFrame:
    """All silences up to the latest micro-batch."""
    folder = f"{output.rstrip('/')}/spans"
    newest = max((name for name in list_children(spark, folder) if name.startswith("batch=")), default=None)
    spans = (spark.read.schema(SPANS).parquet(f"{folder}/{newest}") if newest
             else spark.createDataFrame([], SPANS))
    return silences(spans, threshold_seconds)


def read_alarm_changes(spark: SparkSession, output: str) -> DataFrame:
    """Every alarm raised, cleared or withdrawn so far, with the ``batch`` that did it."""
    folder = f"{output.rstrip('/')}/alarms"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{CHANGES}, batch string")
    return spark.read.schema(f"{CHANGES}, batch string").parquet(folder)


def silent_device_alarms_job(spark: SparkSession, tables_dir: str, threshold_seconds: int = 21600) -> DataFrame:
    """Stream all messages; return the silences of every topic, past and present."""
    root = new_folder(spark, "stream-silences")
    filters, _ = SI.settings(spark, tables_dir)
    SI.finish([start_silence_alarms(SI.message_source(spark, tables_dir), filters, f"{root}/state",
                                    f"{root}/checkpoint", threshold_seconds, available_now=True)])
    return read_silences(spark, f"{root}/state", threshold_seconds)
