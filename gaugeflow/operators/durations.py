"""What a series did between its readings, by UTC day: water used and time in each state.

Cells are compared within their day first, then days by their first and last cell,
so a busy series is spread over as many tasks as it has days.  All cells before the
range count as one day, and so do all after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gaugeflow.functions.numbers import is_number
from gaugeflow.functions.payload import SECONDS_PER_DAY
from gaugeflow.operators.cells import in_seconds, last_before
from gaugeflow.operators.compare import near_range
from gaugeflow.operators.summaries import SERIES, readings


def daily_consumption(store: DataFrame, start: int, stop: int, ending: str) -> DataFrame:
    """Water used per meter and day of ``[start, stop)``, whose bounds are midnights.

    Meters are the series whose qualifier ends in ``ending``; their counters only rise.
    What a counter gained between two readings spreads evenly over the time between
    them.  A counter that fell was reset, and its new value is what it gained.
    Values that are negative, not finite or no numbers are skipped.
    """
    counters = readings(in_seconds(store.where(F.col("qualifier").endswith(ending)))).where("value >= 0")
    cells = placed(counters.withColumn("cell", F.struct("ts", F.col("value").cast("double").alias("value"))), start, stop)
    in_day = Window.partitionBy(*SERIES, "place").orderBy("ts")
    over_days = Window.partitionBy(*SERIES).orderBy("place")
    within = (cells.where((F.col("ts") >= start) & (F.col("ts") < stop))
              .select(*SERIES, F.lag("cell").over(in_day).alias("old"), F.col("cell").alias("new")))
    between = day_edges(cells).select(*SERIES, F.lag("last").over(over_days).alias("old"), F.col("first").alias("new"))
    old, new = F.col("old.value"), F.col("new.value")
    length = F.col("new.ts").cast("double") - F.col("old.ts").cast("double")
    stretches = (within.unionByName(between).where("old is not null")
                 .select(*SERIES, F.col("old.ts").alias("since"), F.col("new.ts").alias("until"),
                         (F.when(new < old, new).otherwise(new - old) / length).alias("rate")))
    return (by_day(stretches, start, stop).groupBy(*SERIES, "day")
            .agg(F.sum(F.col("rate") * F.col("seconds")).alias("amount")))


def state_durations(store: DataFrame, start: int, stop: int) -> DataFrame:
    """Seconds that each series stood in each text state per day of ``[start, stop)``, and its entries.

    A cell holds until the next cell of its series, the last one until ``stop``.  States
    are exact texts that are no numbers; a number ends a state.  A cell enters its state
    if the cell before it, whatever its age, holds another text or does not exist.
    """
    inside = in_seconds(near_range(store, start, stop)).where((F.col("ts") >= start) & (F.col("ts") < stop))
    cell = F.struct("ts", "raw")
    inside = placed(inside.withColumn("cell", cell), start, stop)
    earlier = placed(last_before(store, start).withColumn("cell", cell), start, stop)
    in_day = Window.partitionBy(*SERIES, "place").orderBy("ts")
    over_days = Window.partitionBy(*SERIES).orderBy("place")
    none = F.lit(0).cast("bigint")
    within = inside.select(*SERIES, F.col("raw").alias("state"), F.col("place").alias("number"),
                           (F.lead("ts").over(in_day) - F.col("ts")).alias("seconds"),
                           (F.lag("raw").over(in_day) != F.col("raw")).cast("bigint").alias("entries"))
    days = day_edges(inside.unionByName(earlier)).select(
        *SERIES, "place", "first", "last", F.lag("last").over(over_days)["raw"].alias("earlier"),
        F.coalesce(F.lead("first").over(over_days)["ts"], F.lit(stop)).alias("until"))
    overnight = by_day(days.select(*SERIES, F.col("last.raw").alias("state"), F.col("last.ts").alias("since"), "until"),
                       start, stop).select(*SERIES, "state", "day", "seconds", none.alias("entries"))
    entered = (days.where((F.col("first.ts") >= start) & ~F.col("earlier").eqNullSafe(F.col("first.raw")))
               .select(*SERIES, F.col("first.raw").alias("state"), date_of(F.col("place")).alias("day"),
                       none.alias("seconds"), F.lit(1).cast("bigint").alias("entries")))
    return (within.withColumn("day", date_of(F.col("number"))).drop("number")
            .unionByName(overnight).unionByName(entered).where(~is_number(F.col("state")))
            .groupBy(*SERIES, "state", "day")
            .agg(F.coalesce(F.sum("seconds"), none).alias("seconds"), F.coalesce(F.sum("entries"), none).alias("entries")))


def placed(cells: DataFrame, start: int, stop: int) -> DataFrame:
    """Adds ``place``, the number of a cell's day, with one place before and one after the range."""
    place = (F.when(F.col("ts") < start, day_number(F.lit(start)) - 1)
             .when(F.col("ts") >= stop, day_number(F.lit(stop - 1)) + 1).otherwise(day_number(F.col("ts"))))
    return cells.withColumn("place", place)


def day_edges(cells: DataFrame) -> DataFrame:
    """The ``first`` and the ``last`` cell of every series and place."""
    return cells.groupBy(*SERIES, "place").agg(F.min("cell").alias("first"), F.max("cell").alias("last"))


def by_day(stretches: DataFrame, start: int, stop: int) -> DataFrame:
    """Cuts the times from ``since`` to ``until`` at midnights: one row with its ``seconds`` per ``day`` of the range."""
    number = F.col("number")
    return (stretches.withColumns({"since": F.greatest("since", F.lit(start)), "until": F.least("until", F.lit(stop))})
            .where("since < until")
            .withColumn("number", F.explode(F.sequence(day_number(F.col("since")), day_number(F.col("until") - 1))))
            .withColumn("seconds", F.least("until", (number + 1) * SECONDS_PER_DAY)
                        - F.greatest("since", number * SECONDS_PER_DAY))
            .withColumn("day", date_of(number)).drop("number", "since", "until"))


def day_number(ts: Column) -> Column:
    return F.floor(ts / SECONDS_PER_DAY)


def date_of(number: Column) -> Column:
    return F.date_from_unix_date(number.cast("int"))
