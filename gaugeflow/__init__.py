"""gaugeflow: sensor time-series ingest and downsampling on Apache Spark.

Field devices publish messages on broker topics.  Each message carries a reading
key (epoch seconds), a column family and sensor name, and one or more
``metric:value`` pairs.  The library

* filters messages by topic subscriptions, archives them verbatim, sets malformed
  ones aside and unpivots the rest into a long cell log partitioned by day and
  family (batch or Structured Streaming);
* resolves the log so the last write of each cell wins and merges it into a
  store exported from an older wide-column table;
* answers time-range queries over chosen series, downsampled into buckets by
  maximum, minimum, mean or range, as DataFrames, JSON documents or outbox rows.

Everything is expressed with DataFrame operations and built-in functions so that
Catalyst can push filters into Parquet scans and keep work in generated code.
"""

__version__ = "0.1.0"
