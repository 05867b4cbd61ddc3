"""The user query: scan, select, coalesce, type, bucket and aggregate.

Every function takes the store (a DataFrame of current cells with ``ts``,
``family``, ``qualifier``, ``raw`` and ideally the ``day`` partition column)
and returns a lazy DataFrame.  The whole query is one plan: the range and
series predicates reach the Parquet scan, and a single hash aggregation with a
map-side partial step produces all buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gaugeflow.functions.numbers import is_number, to_float32
from gaugeflow.functions.selectors import parse_selectors
from gaugeflow.operators import buckets as B
from gaugeflow.operators.scan import range_scan, series_predicate
from gaugeflow.session import scratch_root


def selected_cells(store: DataFrame, selector: str | None, start: int | None,
                   stop: int | None):
    series = parse_selectors(selector)
    return range_scan(store, start, stop).where(series_predicate(series)), series


def first_present(store: DataFrame, selector: str, start: int, stop: int) -> DataFrame:
    """Per timestamp in [start, stop), the first present selected cell."""
    cells, series = selected_cells(store, selector, start, stop)
    if series is not None and len(series) == 1:
        # One series has one cell per timestamp: nothing to coalesce.
        return cells.select("ts", "family", "qualifier", "raw")
    return B.first_present(cells)


def typed_points(store: DataFrame, selector: str, start: int, stop: int) -> DataFrame:
    """Coalesced readings as (ts, float) points; a non-number fails the query."""
    cells, series = selected_cells(store, selector, start, stop)
    return B.typed_points(cells, series, selector)


def bucket_assign(store: DataFrame, selector: str, start: int, stop: int,
                  length: int) -> DataFrame:
    B.check_bounds(start, stop, length)
    return B.bucket_assign(typed_points(store, selector, start, stop), start, stop, length)


def bucket_aggregate(store: DataFrame, selector: str, start: int, stop: int,
                     length: int, aggregator: str) -> DataFrame:
    """``(bucket, x, y)`` with ``y`` a float, or a double for Mean."""
    B.check_aggregator(aggregator)
    return B.downsample(bucket_assign(store, selector, start, stop, length), aggregator)


def sensor_query(store: DataFrame, selector: str, start: int, stop: int, length: int,
                 aggregator: str = "Max") -> DataFrame:
    """The whole query, ``y`` widened to double, ordered by bucket."""
    out = bucket_aggregate(store, selector, start, stop, length, aggregator)
    return out.select("bucket", "x", F.col("y").cast("double").alias("y")).orderBy("bucket")


def bucket_summary(store: DataFrame, selector: str, start: int, stop: int,
                   length: int) -> DataFrame:
    """All four aggregates of one query, one row per bucket."""
    return B.summarize(bucket_assign(store, selector, start, stop, length))


def bucket_counts(store: DataFrame, selector: str, start: int, stop: int,
                  length: int) -> DataFrame:
    """How many points lie behind each bucket of a query (edge points count twice)."""
    return B.point_counts(bucket_assign(store, selector, start, stop, length))


def all_series_downsample(store: DataFrame, start: int, stop: int, length: int,
                          aggregator: str = "Max") -> DataFrame:
    """Every series of the store downsampled on its own over one range.

    One aggregation keyed by (family, qualifier, bucket) does all series at
    once.  A series holding a non-number in the range yields no rows: the
    failing series (a small distinct set) are removed with an anti-join after
    aggregation, so the other series are unaffected, nothing fails and no
    series is gathered into one task.
    """
    B.check_bounds(start, stop, length)
    B.check_aggregator(aggregator)
    cells = range_scan(store, start, stop)
    typed = cells.select("family", "qualifier", "ts", is_number(F.col("raw")).alias("ok"),
                         to_float32(F.col("raw")).alias("value"))
    assigned = typed.select(
        "family", "qualifier", "ts", "value", F.col("ok").cast("int").alias("ok"),
        F.explode(B.bucket_index(F.col("ts"), start, length)).alias("bucket"))
    per_bucket = assigned.groupBy("family", "qualifier", "bucket").agg(
        F.max("ts").alias("x"), B.aggregate_value(aggregator).alias("y"),
        F.min("ok").alias("ok"))
    # Checkpoint the (much smaller) aggregated rows so the failing-series set
    # and the output do not both rescan the range.
    scratch_root(store.sparkSession)
    per_bucket = per_bucket.checkpoint()
    failing = per_bucket.where(F.col("ok") == 0).select("family", "qualifier").distinct()
    return (per_bucket.join(failing, ["family", "qualifier"], "left_anti")
            .select("family", "qualifier", "bucket", "x", F.col("y").cast("double").alias("y")))
