"""Composed jobs: ingest into tables, build the store, answer queries."""
