"""Batch ingest: subscribed messages to cell log, reject table and archive.

Each sink is idempotent on its own, so a rerun, or a replayed streaming
micro-batch, adds nothing:

* the cell log (Parquet, partitioned by ``day`` and ``family``) and the reject
  table are appended after an anti-join against the ``seq`` values they
  already hold; all rows of one message are written by one task, and Spark
  commits a task's files together, so a failed earlier attempt leaves whole
  messages or none;
* the archive writes each batch under its own folder, once, with its lines in
  order of ``seq``, and keeps a ledger of archived ``seq`` values to skip repeated
  deliveries that arrive in later batches.

The ledger and the reject table are partitioned by ranges of ``seq``.  A batch opens
only the ranges it touches, however many batches came before.

Only the partitions a batch touches are read for these checks, and a batch
already recorded as done in a sink's ``_batches`` folder is skipped outright.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gaugeflow.functions.days import in_folders, with_days
from gaugeflow.functions.payload import SECONDS_PER_DAY
from gaugeflow.operators import cells as C
from gaugeflow.operators import ingest as I
from gaugeflow.schemas import CELL_LOG, REJECTS
from gaugeflow.session import committed, partition_folders, path_exists, write_whole

# Seq values in one partition of a ledger or of the reject table.
LEDGER_SPAN = 1 << 20
DEFAULT_RECORDS_PER_FILE = 100_000


@dataclass(frozen=True)
class IngestSinks:
    cell_log: str
    rejects: str
    archive: str

    @staticmethod
    def under(root: str) -> "IngestSinks":
        root = root.rstrip("/")
        return IngestSinks(f"{root}/cell_log", f"{root}/rejects", f"{root}/archive")


def _values(df: DataFrame, column: str) -> list:
    """The partition values that a batch touches."""
    return [row[column] for row in df.select(column).distinct().collect()]


def _seq_window(df: DataFrame):
    """Predicate keeping stored rows whose seq lies in the batch's seq range.

    Delivery numbers grow with time, so files of earlier batches hold lower
    ranges and Parquet statistics skip them; a redelivered old message only
    widens the range, so the check stays exact.
    """
    lo, hi = df.agg(F.min("seq"), F.max("seq")).collect()[0]
    if lo is None:
        return F.lit(False)
    return F.col("seq").between(F.lit(lo), F.lit(hi))


def read_cell_log(spark: SparkSession, path: str) -> DataFrame:
    return with_days(spark.read.schema(CELL_LOG).parquet(path)).select(*CELL_LOG.fieldNames())


def read_rejects(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.schema(REJECTS).parquet(*([path] if isinstance(path, str) else path)).select(*REJECTS.fieldNames())


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Archived lines, one row per line, from every committed batch."""
    lines = f"{archive_root.rstrip('/')}/lines"
    if not path_exists(spark, lines):
        return spark.createDataFrame([], "value string")
    return spark.read.option("recursiveFileLookup", "true").text(lines)


def ordered_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Archived lines with ``position``, their number in order of arrival from 1.

    Batches follow each other by id, so ids must sort as the batches arrived.
    Within a batch, file names give the order.  Lines are numbered within their
    file, whose size is capped, and only one row per file goes through a single
    task to find how many lines come before it.
    """
    archive = read_archive(spark, archive_root)
    if not path_exists(spark, f"{archive_root.rstrip('/')}/lines"):
        return archive.select(F.lit(0).cast("bigint").alias("position"), "value")
    lines = archive.select("value", F.col("_metadata.file_path").alias("file"),
                           F.col("_metadata.file_block_start").alias("block"),
                           F.monotonically_increasing_id().alias("row"))
    task, part = (F.regexp_extract("file", pattern, 1).cast("bigint")
                  for pattern in (r"/part-(\d+)-[^/]*$", r"-c(\d+)[^/]*$"))
    earlier = (Window.orderBy(F.regexp_extract("file", "/batch=([^/]*)/", 1), task, part)
               .rowsBetween(Window.unboundedPreceding, -1))
    files = (lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
             .select("file", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before")))
    in_file = F.row_number().over(Window.partitionBy("file").orderBy("block", "row"))
    return (lines.select("file", "value", in_file.alias("line")).join(files, "file")
            .select((F.col("before") + F.col("line")).alias("position"), "value"))


def cluster_by_partition(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The rebalance hint lets adaptive execution hash rows by the partition
    columns, split a partition that is too large for one task into several
    files and merge small ones, so the file count stays near the folder count
    without one task per heavy day.
    """
    return df.hint("rebalance", *partition_cols)


def append_cells(spark: SparkSession, cells: DataFrame, path: str,
                 records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> None:
    """Append the cell-log rows that the log does not hold yet.

    Only the day folders of the batch are opened.  Rows are told apart by their
    place in the message too, so a message stored in part is completed.
    """
    new = cells = in_folders(cells)
    if path_exists(spark, path):
        folders = partition_folders(spark, path, "day", _values(cells, "day"))
        if folders:
            existing = (spark.read.schema(CELL_LOG).option("basePath", path).parquet(*folders)
                        .where(_seq_window(cells)))
            key = ["day", "family", "seq", "pos"]
            new = cells.join(existing.select(*key).distinct(), key, "left_anti")
    (cluster_by_partition(new.select(*CELL_LOG.fieldNames()), ["day", "family"])
     .write.mode("append").option("maxRecordsPerFile", records_per_file)
     .partitionBy("day", "family").parquet(path))


def with_bucket(rows: DataFrame) -> DataFrame:
    """Adds ``bucket``, the range of ``seq`` values that a row belongs to."""
    return rows.withColumn("bucket", F.call_function("div", F.col("seq"), F.lit(LEDGER_SPAN)))


def _touched_buckets(spark: SparkSession, rows: DataFrame, path: str) -> list[str]:
    """The folders of a table by ``bucket`` that may hold ``seq`` values of ``rows``."""
    return partition_folders(spark, path, "bucket", _values(rows, "bucket")) if path_exists(spark, path) else []


def append_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append reject rows of messages the table does not hold yet."""
    new = with_bucket(rejects)
    if folders := _touched_buckets(spark, new, path):
        seen = read_rejects(spark, folders).where(_seq_window(rejects)).select("seq").distinct()
        new = new.join(seen, "seq", "left_anti")
    (cluster_by_partition(new.select(*REJECTS.fieldNames(), "bucket"), ["bucket"])
     .write.mode("append").partitionBy("bucket").parquet(path))


def not_seen_before(spark: SparkSession, rows: DataFrame, ledger: str, batch_id: str) -> DataFrame:
    """Rows whose ``seq`` no other batch recorded in the ledger, plus ``bucket``.

    The batch's own entries are ignored, so a replayed batch finds the same rows again.
    """
    batch = with_bucket(rows)
    folders = _touched_buckets(spark, batch, ledger)
    if not folders:
        return batch
    prior = spark.read.schema("seq bigint, batch string").parquet(*folders).where(F.col("batch") != batch_id)
    return batch.join(prior.select("seq").distinct(), "seq", "left_anti")


def record_seen(rows: DataFrame, ledger: str, batch_id: str) -> None:
    """Record the ``seq`` values of a batch (with ``bucket``) in the ledger.

    A replayed batch records them again, which changes nothing.
    """
    (cluster_by_partition(rows.select("seq", "bucket", F.lit(batch_id).alias("batch")), ["bucket"])
     .write.mode("append").partitionBy("bucket").parquet(ledger))


def write_archive(spark: SparkSession, messages: DataFrame, archive_root: str,
                  batch_id: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> None:
    """Archive payloads of one batch of unique subscribed messages, verbatim.

    ``messages`` has ``seq`` and ``payload``.  A batch is written once under
    ``lines/batch=<id>``, in ascending ``seq`` over its files and within them,
    after its ``seq`` values went to ``ledger``.
    """
    root = archive_root.rstrip("/")
    lines_dir = f"{root}/lines/batch={batch_id}"
    if path_exists(spark, lines_dir):
        return
    as_given = messages.is_cached and not path_exists(spark, f"{root}/ledger")
    batch = not_seen_before(spark, messages.select("seq", "payload"), f"{root}/ledger", batch_id)
    if not as_given:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        record_seen(batch, f"{root}/ledger", batch_id)
        write_whole(spark, lines_dir, I.archive_lines(batch.orderBy("seq")).write
                    .option("maxRecordsPerFile", records_per_file).text)
    finally:
        if not as_given:
            batch.unpersist()


def batch_done(spark: SparkSession, sink: str, batch_id: str) -> bool:
    """True once ``batch_id`` was fully appended to ``sink``."""
    return committed(spark, f"{sink.rstrip('/')}/_batches/{batch_id}")


def mark_batch_done(spark: SparkSession, sink: str, batch_id: str) -> None:
    """Record that ``batch_id`` was appended (a folder Spark readers skip)."""
    folder = f"{sink.rstrip('/')}/_batches/{batch_id}"
    if not committed(spark, folder):
        (spark.range(1, numPartitions=1).select(F.lit(batch_id).alias("batch"))
         .write.mode("append").parquet(folder))


def prepare_messages(messages: DataFrame, patterns, families) -> DataFrame:
    """Subscribed, de-duplicated and classified messages of one batch.

    ``patterns`` is a list of enabled patterns or the subscription table.
    """
    if isinstance(patterns, DataFrame):
        subscribed = I.topic_filter_table(messages.select("seq", "topic", "payload"), patterns)
    else:
        subscribed = I.topic_filter(messages.select("seq", "topic", "payload"), patterns)
    unique = I.unique_messages(subscribed.select("seq", "payload"))
    return I.classified(unique, families)


def ingest_messages(spark: SparkSession, messages: DataFrame, patterns,
                    families, sinks: IngestSinks, batch_id: str,
                    records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> None:
    """Write one batch of raw messages to the three sinks.

    The checked batch is persisted once (memory, spilling to disk) so the
    three writes share one scan, filter and de-duplication; a lost executor
    only recomputes its blocks.  Fields are taken from the payload again, which is
    less work than to store them.
    """
    todo = [sink for sink in (sinks.archive, sinks.rejects, sinks.cell_log)
            if not batch_done(spark, sink, batch_id)]
    if not todo:
        return
    prepared = (prepare_messages(messages, patterns, families).select("seq", "payload", "_reason")
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if sinks.archive in todo:
            write_archive(spark, prepared, sinks.archive, batch_id, records_per_file)
            mark_batch_done(spark, sinks.archive, batch_id)
        if sinks.rejects in todo:
            append_rejects(spark, I.reject_messages(prepared), sinks.rejects)
            mark_batch_done(spark, sinks.rejects, batch_id)
        if sinks.cell_log in todo:
            append_cells(spark, I.parse_messages(I.with_fields(prepared)), sinks.cell_log, records_per_file)
            mark_batch_done(spark, sinks.cell_log, batch_id)
    finally:
        prepared.unpersist()


def ingest_batch(spark: SparkSession, messages: DataFrame, filters: DataFrame,
                 families: DataFrame, sinks: IngestSinks, batch_id: str,
                 records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> DataFrame:
    """Batch ingest; returns the cell log as written."""
    ingest_messages(spark, messages, filters, families,
                    sinks, batch_id, records_per_file)
    return read_cell_log(spark, sinks.cell_log)


def archive_replay(archive: DataFrame, families) -> DataFrame:
    """Rebuild the message cells from ``ordered_archive`` lines alone.

    Lines are parsed with the ingest rules and the last write of a cell wins.
    The result equals the lost table, except where a payload held a line break:
    its parts are read as messages of their own.
    """
    lines = archive.select(F.col("position").alias("seq"), F.col("value").alias("payload"))
    return (C.cell_upsert(I.parse_messages(I.classified(lines, families)))
            .withColumn("day", F.expr(f"ts div {SECONDS_PER_DAY}")))
