"""Small hand-built inputs with known answers.

The messages are made up for the tests: one tank sensor and one gateway on a
``site`` with two subscriptions, including a late correction, an unsubscribed
topic, a parent-level topic and a trailing comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import cells as C
from gaugeflow.operators import ingest as I
from gaugeflow.schemas import MESSAGES, SNAPSHOT

S, E, L = 1447352139, 1447352473, 12
PATTERNS = ["site/sensor/#", "site/network/#"]
FAMILIES = ["data", "tele"]

MESSAGES_F1 = [
    (1, "site/sensor/tank1", "1447352138,data:sensor1,level:99"),
    (2, "site/sensor/tank1", "1447352139,data:sensor1,level:10.5,flow:2"),
    (3, "site/sensor/tank1", "1447352145,data:sensor1,level:77"),
    (4, "site/sensor/tank1", "1447352151,data:sensor1,level:20.25"),
    (5, "site/network/gw1", "1447352151,tele:sensor1,tele2:-70"),
    (6, "site/network", "1447352155,tele:sensor1,tele2:-65"),
    (7, "site/sensor/tank1", "1447352160,data:sensor1,level:0.1"),
    (8, "site/sensor/tank1", "1447352199,data:sensor1,level:5"),
    (9, "site/sensor/tank1", "1447352472,data:sensor1,level:7,"),
    (10, "site/sensor/tank1", "1447352473,data:sensor1,level:88"),
    (11, "site/sensor/tank1", "1447352145,data:sensor1,level:12"),
    (12, "site/sensors/tank1", "1447352146,data:sensor1,level:500"),
]


def messages(spark: SparkSession, rows=None) -> DataFrame:
    import datetime as dt
    at = dt.datetime(2015, 11, 12, 18, 30)
    data = [(seq, topic, payload, at) for seq, topic, payload in (rows or MESSAGES_F1)]
    return spark.createDataFrame(data, MESSAGES)


def cell_log(spark: SparkSession, rows=None) -> DataFrame:
    subscribed = I.topic_filter(messages(spark, rows), PATTERNS)
    return I.parse_messages(I.classified(I.unique_messages(subscribed.select("seq", "payload")),
                                         FAMILIES))


def store(spark: SparkSession, rows=None) -> DataFrame:
    empty = spark.createDataFrame([], SNAPSHOT)
    return C.store_merge(empty, FAMILIES, cell_log(spark, rows))
