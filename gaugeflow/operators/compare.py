"""Comparison of series that report at different times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gaugeflow.functions.payload import SECONDS_PER_DAY
from gaugeflow.operators.cells import in_seconds
from gaugeflow.operators.scan import range_scan
from gaugeflow.operators.summaries import readings


def aligned_series(store: DataFrame, first: tuple[str, str], second: tuple[str, str], start: int,
                   stop: int) -> DataFrame:
    """The second series' value at every reading of the first in ``[start, stop)``.

    Between two readings of the second series its value lies on the straight line
    that joins them, however far apart they are; ``gap_seconds`` tells how far.  Both
    are null before its first and after its last reading.

    Readings are matched day by day.  Each day also gets the nearest readings before
    and after it, which are found among one row for each day.
    """
    ours = (readings(in_seconds(series(near_range(store, start, stop), *first)))
            .where(F.col("ts").between(start, stop - 1)))
    theirs = readings(in_seconds(series(store, *second))).withColumn("point", F.struct("ts", "value"))
    days = theirs.groupBy("day").agg(F.min("point").alias("earliest"), F.max("point").alias("latest"))
    # looking ahead is looking back in reverse order, which takes one pass
    order, back = (Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1) for day in (F.asc("day"), F.desc("day")))
    wanted = ours.select("day").distinct().join(days, "day", "full_outer")
    around = wanted.select(
        "day", F.last("latest", True).over(order).alias("day_before"),
        F.last("earliest", True).over(back).alias("day_after"))
    both = (ours.select("day", "ts", F.col("value").alias("a"), F.lit(None).cast("struct<ts:bigint,value:float>").alias("point"))
            .unionByName(theirs.where(F.col("day").between(start // SECONDS_PER_DAY, stop // SECONDS_PER_DAY))
                         .select("day", "ts", F.lit(None).cast("float").alias("a"), "point"))
            .groupBy("day", "ts").agg(F.max("a").alias("a"), F.max("point").alias("point")))
    so_far, from_here = (Window.partitionBy("day").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
                         for ts in (F.asc("ts"), F.desc("ts")))
    found = both.select(
        "day", "ts", "a", F.last("point", True).over(so_far).alias("before"),
        F.last("point", True).over(from_here).alias("after"))
    found = (found.where("a is not null").join(around, "day")
             .select("ts", "a", F.coalesce("before", "day_before").alias("before"),
                     F.coalesce("after", "day_after").alias("after")))
    low, high = F.col("before.value").cast("double"), F.col("after.value").cast("double")
    gap = F.col("after.ts") - F.col("before.ts")
    line = low + (high - low) * (F.col("ts") - F.col("before.ts")) / gap
    return found.select("ts", "a", F.when(gap == 0, low).when(gap > 0, line).alias("b"), gap.alias("gap_seconds"))


def series(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    return cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))


def near_range(store: DataFrame, start: int, stop: int) -> DataFrame:
    """Cells keyed within the range, in seconds or in milliseconds."""
    return range_scan(store, start, stop).unionByName(range_scan(store, 1000 * start, 1000 * stop))
