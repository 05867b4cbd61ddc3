"""Reading the store: time ranges, series selection, previews and wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gaugeflow.functions.days import FOLDER, folder_of
from gaugeflow.functions.payload import SECONDS_PER_DAY
from gaugeflow.functions.selectors import byte_order, parse_selectors
from gaugeflow.schemas import CELL_COLUMNS


def day_of(ts: int) -> int:
    return ts // SECONDS_PER_DAY


def _day_column(cells: DataFrame) -> str | None:
    """The column that the folders of a stored table go by, or else ``day``, if there is one."""
    return next((name for name in (FOLDER, "day") if name in cells.columns), None)


def range_scan(cells: DataFrame, start: int | None = None,
               stop: int | None = None) -> DataFrame:
    """Cells with ``start <= ts < stop``; a missing bound is open.

    A predicate on the days is added so a store partitioned by day only lists the
    folders that can hold the range.
    """
    cond = F.lit(True)
    day = _day_column(cells)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start))
        if day:
            cond = cond & (F.col(day) >= F.lit(folder_of(day_of(start))))
    if stop is not None:
        cond = cond & (F.col("ts") < F.lit(stop))
        if day:
            cond = cond & (F.col(day) <= F.lit(day_of(stop - 1)))
    return cells.where(cond)


def series_predicate(series: list[tuple[str, str]] | None):
    if series is None:
        return F.lit(True)
    families = sorted({f for f, _ in series})
    pred = F.lit(False)
    for family, qualifier in series:
        pred = pred | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    # The family list alone prunes the family partitions of the store.
    return F.col("family").isin(families) & pred


def select_series(cells: DataFrame, selector: str | list[tuple[str, str]] | None) -> DataFrame:
    """Cells of the selected series (all series when no selector remains)."""
    series = parse_selectors(selector) if isinstance(selector, str) or selector is None \
        else (list(selector) or None)
    return cells.where(series_predicate(series))


def _days(store: DataFrame, day: str, start: int | None) -> list[int]:
    """The days or day folders of a store from ``start`` on; a partitioned store reads no data for it."""
    days = store.select(F.col(day).alias("day")).distinct()
    if start is not None:
        days = days.where(F.col("day") >= folder_of(day_of(start)))
    return sorted(row.day for row in days.collect())


def preview_rows(store: DataFrame, families: list[str] | None = None,
                 start: int | None = None, limit: int | None = None) -> DataFrame:
    """Every cell of the first ``limit`` timestamps from ``start``, in whole families.

    The limit counts distinct timestamps.  On a store partitioned by day the
    scan grows like a key-ordered scan would: it reads the first day folder
    from ``start``, then twice as many, and so on, until those days hold
    ``limit`` distinct timestamps (days are key ranges, so the first
    timestamps of all later days come after them).  The cut-off timestamp is
    then a top-k of distinct keys, and the cells are read with a plain range
    predicate instead of a join.
    """
    cells = store
    if families is not None:
        cells = cells.where(F.col("family").isin(list(families)))
    cells = range_scan(cells, start, None)
    if limit is None:
        return cells.select(*CELL_COLUMNS)
    if limit <= 0:
        return cells.limit(0).select(*CELL_COLUMNS)
    day = _day_column(store)
    days = _days(store, day, start) if day else None
    if days:
        take = 1
        while take < len(days):
            found = (cells.where(F.col(day).isin(days[:take])).select("ts").distinct()
                     .limit(limit).count())
            if found >= limit:
                break
            take *= 2
        cells = cells.where(F.col(day) <= F.lit(days[min(take, len(days)) - 1]))
    last = (cells.select("ts").distinct().orderBy("ts").limit(limit)
            .agg(F.max("ts").alias("last")))
    return cells.where(F.col("ts") <= last.scalar()).select(*CELL_COLUMNS)


def wide_rows(cells: DataFrame, series: list[tuple[str, str]] | None) -> DataFrame:
    """One row per timestamp with a string column per series.

    ``line`` is ``ts,v1,v2,...`` with the present values in (family,
    qualifier) byte order and no placeholder for gaps.  For all series
    (``None``) the line is the only column beside ``ts``.
    """
    if series is None:
        values = F.array_sort(F.collect_list(F.struct("family", "qualifier", "raw")))
        return cells.groupBy("ts").agg(values.alias("cells")).select(
            "ts", F.concat_ws(",", F.col("ts").cast("string"), F.col("cells.raw")).alias("line"))
    ordered = byte_order(list(series))
    names = [f"{f}:{q}" for f, q in ordered]
    picked = select_series(cells, ordered).withColumn(
        "series", F.concat("family", F.lit(":"), "qualifier"))
    wide = picked.groupBy("ts").pivot("series", names).agg(F.first("raw"))
    line = F.concat_ws(",", F.col("ts").cast("string"), *[F.col(f"`{n}`") for n in names])
    return wide.select("ts", line.alias("line"), *[F.col(f"`{n}`") for n in names])
