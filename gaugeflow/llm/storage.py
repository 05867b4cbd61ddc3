"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import new_folder


def stored(rows: DataFrame) -> DataFrame:
    """Writes the rows once and reads them back, so that later steps never compute them again."""
    path = new_folder(rows.sparkSession, "llm")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_side(rows: DataFrame, limit_bytes: int = 64 << 20) -> DataFrame:
    """Marks stored rows for a broadcast if their text form is below the limit.

    Larger tables are returned as they are and join by shuffle.
    """
    size = rows.agg(F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))).first()[0] or 0
    return F.broadcast(rows) if size <= limit_bytes else rows
