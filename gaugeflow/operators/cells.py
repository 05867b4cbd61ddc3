"""Cell resolution: last write wins, snapshot import and the merged store.

All resolution is one aggregation on the cell key ``(ts, family, qualifier)``
taking the value of the largest write order, with a partial step before the
shuffle, so copies and rewrites of one cell fold map-side; no window or
self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gaugeflow.functions.payload import SECONDS_PER_DAY, family_declared
from gaugeflow.operators.ingest import with_declared

KEY = ["ts", "family", "qualifier"]

BAD_KEY = "bad_key"
UNKNOWN_FAMILY = "unknown_family"

# Write order ``w`` of a store cell: struct(origin, w1, w2, tie).  Message
# writes (origin 1, ordered by seq then pos) beat snapshot cells (origin 0,
# ordered by version, then by value).


def cell_upsert(cell_log: DataFrame) -> DataFrame:
    """One row per cell key, keeping the raw value of the largest (seq, pos)."""
    return (cell_log.groupBy(*KEY)
            .agg(F.max_by("raw", F.struct("seq", "pos")).alias("raw")))


def overwritten_cells(cell_log: DataFrame) -> DataFrame:
    """Cells written more than once, with the first and the final value."""
    order = F.struct("seq", "pos")
    return (cell_log.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.min_by("raw", order).alias("first_raw"),
                 F.max_by("raw", order).alias("final_raw"))
            .where(F.col("writes") > 1))


def _snapshot_checked(snapshot: DataFrame, families) -> DataFrame:
    checked, declared = with_declared(snapshot, "family", families)
    key_ok = F.col("row_key").rlike(r"\A[0-9]+\z")
    ts = F.when(key_ok, F.col("row_key").try_cast("bigint"))
    reason = (F.when(ts.isNull(), F.lit(BAD_KEY))
              .when(~family_declared(F.col("family"), declared), F.lit(UNKNOWN_FAMILY)))
    return checked.select(*snapshot.columns, ts.alias("_ts"), reason.alias("_reason"))


def snapshot_rejects(snapshot: DataFrame, families) -> DataFrame:
    """Exported cells that cannot enter the store, each listed once."""
    return (_snapshot_checked(snapshot, families)
            .where(F.col("_reason").isNotNull())
            .select("row_key", "family", "qualifier", "value", "version",
                    F.col("_reason").alias("reason"))
            .distinct())


def snapshot_writes(snapshot: DataFrame, families) -> DataFrame:
    """Usable snapshot rows as store writes (cell key, raw, write order)."""
    return (_snapshot_checked(snapshot, families)
            .where(F.col("_reason").isNull())
            .select(F.col("_ts").alias("ts"), "family", "qualifier",
                    F.col("value").alias("raw"),
                    F.struct(F.lit(0).alias("origin"), F.col("version").alias("w1"),
                             F.lit(0).cast("bigint").alias("w2"),
                             F.col("value").alias("tie")).alias("w")))


def message_writes(cell_log: DataFrame) -> DataFrame:
    """Cell-log rows as store writes."""
    return cell_log.select(
        *KEY, "raw",
        F.struct(F.lit(1).alias("origin"), F.col("seq").alias("w1"),
                 F.col("pos").cast("bigint").alias("w2"),
                 F.lit("").alias("tie")).alias("w"))


def store_writes(store: DataFrame) -> DataFrame:
    """Rows of a stored table as writes, so merging again is idempotent."""
    return store.select(
        *KEY, "raw",
        F.struct("origin", "w1", "w2",
                 F.when(F.col("origin") == 0, F.col("raw")).otherwise(F.lit(""))
                 .alias("tie")).alias("w"))


def resolve_writes(writes: DataFrame) -> DataFrame:
    """The winning write of each cell, as a store row with its provenance."""
    # Write orders are unique per cell (ties in a snapshot version fall back to
    # the value itself), so the largest (w, raw) pair is the winning write.
    won = writes.groupBy(*KEY).agg(F.max(F.struct("w", "raw")).alias("m"))
    return won.select(*KEY, F.col("m.raw").alias("raw"),
                      F.col("m.w.origin").alias("origin"), F.col("m.w.w1").alias("w1"),
                      F.col("m.w.w2").alias("w2"),
                      F.expr(f"ts div {SECONDS_PER_DAY}").alias("day"))


def snapshot_cells(snapshot: DataFrame, families) -> DataFrame:
    """Current cells of the export: newest version, then greatest value, wins."""
    return resolve_writes(snapshot_writes(snapshot, families)).select(*KEY, "raw")


def store_merge(snapshot: DataFrame, families, cell_log: DataFrame) -> DataFrame:
    """The store: snapshot cells upserted with every message cell.

    A message cell replaces the snapshot cell of the same key whatever the
    versions; cells present on one side only are kept.  One aggregation.
    """
    return resolve_writes(snapshot_writes(snapshot, families)
                          .unionByName(message_writes(cell_log)))


def merge_conflicts(snapshot: DataFrame, families,
                    cell_log: DataFrame) -> DataFrame:
    """Cells whose exported value a message overwrote with a different value.

    The snapshot winner and the message winner of each key come out of one
    aggregation over the union of both, instead of a join of two large tables.
    """
    writes = (snapshot_writes(snapshot, families)
              .unionByName(message_writes(cell_log)))
    is_snap = F.col("w.origin") == 0
    per_key = writes.groupBy(*KEY).agg(
        F.max_by(F.when(is_snap, F.col("raw")), F.when(is_snap, F.col("w"))).alias("snapshot_raw"),
        F.max_by(F.when(~is_snap, F.col("raw")), F.when(~is_snap, F.col("w"))).alias("message_raw"),
        F.max(is_snap.cast("int")).alias("has_snap"),
        F.max((~is_snap).cast("int")).alias("has_msg"))
    return (per_key.where((F.col("has_snap") == 1) & (F.col("has_msg") == 1)
                          & (F.col("snapshot_raw") != F.col("message_raw")))
            .select(*KEY, "snapshot_raw", "message_raw"))


def in_seconds(store: DataFrame) -> DataFrame:
    """The store with keys of 13 digits, which are in milliseconds, moved to their second.

    A cell that was keyed in seconds wins over moved ones; of these the latest wins.
    """
    return (store.groupBy(second_of_key().alias("second"), "family", "qualifier")
            .agg(F.max_by("raw", F.struct((~in_milliseconds()).alias("kept"), "ts")).alias("raw"))
            .select(F.col("second").alias("ts"), "family", "qualifier", "raw",
                    F.expr("second div 86400").alias("day")))


def last_before(store: DataFrame, start: int) -> DataFrame:
    """The last cell of every series before ``start``, as ``in_seconds`` would give it.

    Older cells are folded before the shuffle, however many there are.
    """
    cell = F.struct(second_of_key().alias("second"), (~in_milliseconds()).alias("kept"), "ts", "raw")
    return (store.where(second_of_key() < start).groupBy("family", "qualifier").agg(F.max(cell).alias("cell"))
            .select(F.col("cell.second").alias("ts"), "family", "qualifier", "cell.raw",
                    F.expr("cell.second div 86400").alias("day")))


def in_milliseconds() -> Column:
    return F.col("ts").between(10**12, 10**13 - 1)


def second_of_key() -> Column:
    return F.when(in_milliseconds(), F.expr("ts div 1000")).otherwise(F.col("ts"))
