"""DataFrame-to-DataFrame operators of ingest, store and query."""
