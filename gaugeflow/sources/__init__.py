"""Sources: the raw tables of the back end and the arriving message stream."""

from gaugeflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
