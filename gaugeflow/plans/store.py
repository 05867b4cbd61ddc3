"""The store: the current cell table every query reads.

It is written as Parquet partitioned by ``day`` and ``family`` and sorted by
``qualifier`` and ``ts`` inside each file, so a query's time range prunes day
folders, its families prune family folders, and row-group statistics skip the
qualifiers it does not select.  Beside each value the store keeps the write
that produced it (``origin``, ``w1``, ``w2``) so later merges stay
order-independent and idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.days import in_folders, with_days
from gaugeflow.operators import cells as C
from gaugeflow.schemas import STORE
from gaugeflow.session import committed, new_folder, partition_folders, write_whole

STORE_COLUMNS = STORE.fieldNames()


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return with_days(spark.read.schema(STORE).parquet(path))


def write_store(store: DataFrame, path: str, mode: str = "errorifexists",
                dynamic: bool = False) -> None:
    """Write resolved store rows, clustered by (day, family) and sorted for skipping.

    With ``dynamic`` an overwrite replaces only the partitions present in
    ``store``.
    """
    from gaugeflow.plans.ingest import cluster_by_partition
    writer = (cluster_by_partition(in_folders(store.select(*STORE_COLUMNS)), ["day", "family"])
              .sortWithinPartitions("day", "family", "qualifier", "ts")
              .write.mode(mode))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day", "family").parquet(path)


def write_in_seconds(store: DataFrame, path: str) -> DataFrame:
    """Write the store with all keys in seconds to the new folder ``path`` and open it."""
    from gaugeflow.plans.ingest import cluster_by_partition
    rows = C.in_seconds(store)
    (cluster_by_partition(in_folders(rows), ["day", "family"])
     .sortWithinPartitions("day", "family", "qualifier", "ts")
     .write.partitionBy("day", "family").parquet(path))
    return with_days(store.sparkSession.read.schema(rows.schema).parquet(path)).select(*rows.columns)


def build_store(spark: SparkSession, snapshot: DataFrame, families,
                cell_log: DataFrame, path: str) -> DataFrame:
    """Merge snapshot and message cells into a new store at ``path``.

    A store at ``path`` is left unchanged, so a rerun does nothing.
    """
    write_whole(spark, path, partial(write_store, C.store_merge(snapshot, families, cell_log)))
    return read_store(spark, path)


def merge_into_store(spark: SparkSession, store_path: str, cell_log_batch: DataFrame,
                     staging: str | None = None) -> None:
    """Merge a batch of cell-log rows into the store in place.

    Only the (day, family) folders the batch touches are opened.  They are
    merged with the batch by write order into the ``staging`` folder first and
    then replace the old ones by dynamic partition overwrite, so untouched
    partitions stay as they are.  After a crash during the replacement, a call
    with the same staging folder finds the merged rows there and only repeats
    the replacement.  Merging the same batch twice gives the same table.
    """
    staging = staging or new_folder(spark, "merge")
    if not committed(spark, staging):
        batch = in_folders(cell_log_batch).persist()
        try:
            days = [row.day for row in batch.select("day").distinct().collect()]
            writes = C.message_writes(batch)
            folders = partition_folders(spark, store_path, "day", days)
            if folders:
                current = spark.read.schema(STORE).option("basePath", store_path).parquet(*folders)
                touched = batch.select("day", "family").distinct()
                current = current.join(touched, ["day", "family"], "left_semi")
                writes = C.store_writes(current).unionByName(writes)
            # what an interrupted attempt left is resolved away: all its rows are repeated
            C.resolve_writes(writes).select(*STORE_COLUMNS).write.mode("append").parquet(staging)
        finally:
            batch.unpersist()
    merged = spark.read.schema(STORE).parquet(staging).distinct()
    write_store(merged, store_path, mode="overwrite", dynamic=True)
