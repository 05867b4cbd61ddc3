"""Folders of the tables that are stored by day.

A key in milliseconds lies 1,000 times as far from day 0 as the same moment in
seconds, so each 86 seconds of such keys would be a day of their own.  A folder
therefore holds all days that agree in their first five digits and has the name of
the first.  That is one day for keys in seconds up to the year 2243, and one day of
real time for keys in finer units.  A table has as many folders as its readings
cover days, however many readings there are.  Folders keep the order of their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gaugeflow.functions.payload import SECONDS_PER_DAY

DIGITS = 5
FOLDER = "day_folder"


def folder_of(day: int) -> int:
    """The name of the folder that holds ``day``."""
    text = str(day)
    return int(text[:DIGITS].ljust(len(text), "0"))


def in_folders(rows: DataFrame) -> DataFrame:
    """Puts the name of the folder in ``day``, for a write partitioned by it."""
    return rows.withColumn("day", _folder(F.col("day")))


def with_days(stored: DataFrame) -> DataFrame:
    """Rows of a table written by ``in_folders`` with their own ``day``; the folder's is ``day_folder``."""
    return (stored.withColumnRenamed("day", FOLDER)
            .withColumn("day", F.expr(f"ts div {SECONDS_PER_DAY}")))


def _folder(day: Column) -> Column:
    text = day.cast("string")
    return F.rpad(F.substring(text, 1, DIGITS), F.length(text), F.lit("0")).cast("bigint")
