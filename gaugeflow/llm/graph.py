"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

PARTS = 16


def connected_components(links: DataFrame) -> DataFrame:
    """Returns ``node`` and ``component``, the smallest node that can be reached.

    ``links`` has two columns of node numbers.  Only linked nodes are returned.
    Rounds of star operations (Kiveris et al., "Connected Components in
    MapReduce and Beyond") point every node at its smallest neighbour, then at
    that one's smallest neighbour, until nothing moves.  The number of links
    never grows.  Each round is written to the shared folder, so a lost
    executor repeats one round at most.
    """
    a, b = (F.col(name) for name in links.columns)
    stars = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct())
    state = signature(stars)
    while True:
        stars = stored(small_star(large_star(stars)).distinct())
        before, state = state, signature(stars)
        if state == before:
            break
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def spread_join(rows: DataFrame, small: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Inner join that deals the rows of one key over ``PARTS`` tasks, by the hash of column ``by``."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return (rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
            .join(small.withColumn("part", parts), [*keys, "part"]).drop("part"))


def large_star(stars: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = both.toDF("node", "near")
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    return (spread_join(near.where("near > node"), least, ["node"], "near")
            .select(F.col("near").alias("high"), F.least("least", "node").alias("low")))


def small_star(stars: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = (spread_join(stars, least, ["high"], "low").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.toDF("high", "low"))


def signature(stars: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mark = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(mark)).first())
