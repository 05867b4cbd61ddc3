"""Coalescing, typing, bucketing and downsampling of one query's readings.

Buckets are anchored at the start ``S`` of the query with length ``L`` and are
closed at both ends: bucket ``k`` is ``[S + kL, S + (k+1)L]`` for every
``k >= 0`` with ``S + kL <= E - 1``.  A point on an inner edge therefore lies
in two buckets.  Each non-empty bucket gives one row stamped with the latest
timestamp in it (adjacent buckets may share it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gaugeflow.functions.numbers import float32_or_fail, is_number, to_float32
from gaugeflow.functions.selectors import byte_order

AGGREGATORS = ("Max", "Min", "Mean", "Range")


def check_bounds(start, stop, length=None) -> None:
    if start is None or stop is None:
        raise ValueError("start and stop are required")
    if length is not None and length <= 0:
        raise ValueError(f"bucket length must be positive, not {length}")


def check_aggregator(name: str) -> None:
    if name not in AGGREGATORS:
        raise ValueError(f"unknown aggregator {name!r}; use one of {AGGREGATORS}")


def _rank(series: list[tuple[str, str]]) -> Column:
    """Position of a cell's series in store byte order (0 is first)."""
    rank = None
    for i, (family, qualifier) in enumerate(byte_order(series)):
        cond = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    return rank


def first_present(cells: DataFrame) -> DataFrame:
    """Per timestamp, the cell of the smallest (family, qualifier) in byte order.

    Used for output that names the chosen cell; the typed query path below
    avoids carrying strings through the aggregation.
    """
    firsts = cells.groupBy("ts").agg(
        F.min(F.struct("family", "qualifier", "raw")).alias("c"))
    return firsts.select("ts", F.col("c.family").alias("family"),
                         F.col("c.qualifier").alias("qualifier"),
                         F.col("c.raw").alias("raw"))


def typed_points(cells: DataFrame, series: list[tuple[str, str]] | None,
                 fail_label: str = "a selected series") -> DataFrame:
    """Coalesced readings typed as ``(ts long, value float)``.

    With one series there is one cell per timestamp and no aggregation.  With
    a known list of series each cell gets its rank in byte order and the
    coalesce is a ``min_by`` over fixed-width columns, which Spark runs as a
    hash aggregation with a map-side partial step.  A non-number in a chosen
    reading raises an error; hidden readings are never checked.
    """
    if series is not None and len(series) == 1:
        return cells.select("ts", float32_or_fail(F.col("raw"), fail_label).alias("value"))
    if series is None:
        chosen = first_present(cells)
        return chosen.select("ts", float32_or_fail(F.col("raw"), fail_label).alias("value"))
    ranked = cells.select("ts", _rank(series).alias("rank"),
                          is_number(F.col("raw")).alias("ok"),
                          to_float32(F.col("raw")).alias("v"))
    firsts = ranked.groupBy("ts").agg(F.min_by("v", "rank").alias("v"),
                                      F.min_by("ok", "rank").alias("ok"))
    return firsts.select("ts", F.when(F.col("ok"), F.col("v")).otherwise(
        F.raise_error(F.lit(f"not a number in {fail_label}")).cast("float")).alias("value"))


def int_div(a: Column, b: Column) -> Column:
    """Integer division of longs (SQL ``div``), exact over the whole long range."""
    return F.call_function("div", a, b)


def bucket_index(ts: Column, start: Column | int, length: Column | int) -> Column:
    """Bucket numbers of a timestamp: one, or two for a point on an inner edge.

    A distance beyond the long range is divided as a decimal; a bucket number
    beyond it is null.
    """
    safe = isinstance(start, int) and start >= 0
    start = F.lit(start) if isinstance(start, int) else start
    length = F.lit(length) if isinstance(length, int) else length
    offset = ts - start if safe else F.try_subtract(ts, start)
    k, rest = int_div(offset, length), offset % length
    if not safe:
        wide, unit = ts.cast("decimal(19,0)") - start.cast("decimal(19,0)"), length.cast("decimal(19,0)")
        k = F.coalesce(k, ((wide - wide % unit) / unit).try_cast("bigint"))
        rest = F.coalesce(rest, (wide % unit).cast("bigint"))
    edge = (rest == 0) & (k > 0)
    return F.when(edge, F.array(k - 1, k)).otherwise(F.array(k))


def bucket_assign(points: DataFrame, start: int, stop: int, length: int) -> DataFrame:
    """One row per (point, bucket containing it); points outside [start, stop) drop."""
    check_bounds(start, stop, length)
    inside = points.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(stop)))
    return inside.select(F.explode(bucket_index(F.col("ts"), start, length)).alias("bucket"),
                         "ts", "value")


def aggregate_value(name: str) -> Column:
    """The ``y`` of one aggregator over a bucket's float values."""
    check_aggregator(name)
    v = F.col("value")
    if name == "Max":
        return F.max(v)
    if name == "Min":
        return F.min(v)
    if name == "Mean":
        return F.avg(v)
    return F.max(v) - F.min(v)


def downsample(assigned: DataFrame, aggregator: str, keys: list[str] | None = None) -> DataFrame:
    """One row per non-empty bucket: ``x`` = latest timestamp, ``y`` = aggregate.

    Spark orders NaN above every number, so Max and Range give NaN when a
    bucket holds one, Min only when all values are NaN, and Mean whenever any
    value is NaN.  Range subtracts in 32-bit floats; Mean averages in doubles.
    """
    keys = list(keys or []) + ["bucket"]
    return assigned.groupBy(*keys).agg(F.max("ts").alias("x"),
                                       aggregate_value(aggregator).alias("y"))


def summarize(assigned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All four aggregates per bucket in one pass."""
    keys = list(keys or []) + ["bucket"]
    v = F.col("value")
    return assigned.groupBy(*keys).agg(
        F.max("ts").alias("x"), F.max(v).alias("max_y"), F.min(v).alias("min_y"),
        F.avg(v).alias("mean_y"), (F.max(v) - F.min(v)).alias("range_y"))


def point_counts(assigned: DataFrame) -> DataFrame:
    """Per non-empty bucket: the latest timestamp and the number of points in it."""
    return assigned.groupBy("bucket").agg(F.max("ts").alias("x"),
                                          F.count("value").alias("points"))
