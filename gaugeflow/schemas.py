"""Declared schemas of inputs and outputs.  Sources never infer a schema."""

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SNAPSHOT = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("series", T.StringType()),
    T.StructField("start_arg", T.StringType()),
    T.StructField("stop_arg", T.StringType()),
    T.StructField("length_arg", T.StringType()),
    T.StructField("aggregator", T.StringType()),
    T.StructField("connection", T.StringType()),
    T.StructField("broker", T.StringType()),
    T.StructField("reply_topic", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

TOPIC_FILTERS = T.StructType([
    T.StructField("filter_id", T.LongType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

FAMILIES = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("declared_at", T.TimestampType()),
])

# The cell log: one row per stored metric pair of a message.
CELL_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("day", T.LongType()),
])

REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# The store keeps, beside each current value, the write that produced it:
# origin 1 with (seq, pos) for message cells, origin 0 with the snapshot version.
STORE = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("origin", T.IntegerType()),
    T.StructField("w1", T.LongType()),
    T.StructField("w2", T.LongType()),
    T.StructField("day", T.LongType()),
])

TABLE_SCHEMAS = {
    "sensor_messages": MESSAGES,
    "cell_snapshot": SNAPSHOT,
    "query_requests": REQUESTS,
    "topic_filters": TOPIC_FILTERS,
    "declared_families": FAMILIES,
}

CELL_COLUMNS = ["ts", "family", "qualifier", "raw"]
