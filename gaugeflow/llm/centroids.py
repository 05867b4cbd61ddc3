"""Clusters vectors around centroids, with exact integer arithmetic.

Each round builds a vantage-point tree over the centroids and sends it to all
tasks.  Every vector searches it best first: it opens the nearest part of the tree
that is left, and leaves out parts that lie further away than the best centroid so
far.  Parts at exactly that distance are opened too, as they may hold an equally
near centroid with a smaller number.

A task searches for all vectors of a batch side by side, each in its own order.
Tasks return sums, of which there are only as many as centroids have components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Up to here the squared distance of two vectors of 64 components fits 64 bits.
LARGEST = 1 << 27
LEAF = 4
#: Numbers in a batch's table of distances to the parts of the tree.
TABLE = 1 << 20
#: More than the rounding error of a distance, relative to the distances compared.
ROUNDING = 1e-12


@dataclass
class Node:
    """A part of the tree: a vantage point and two halves by distance from it, or a few centroids."""

    members: np.ndarray
    vantage: int | None = None
    #: Distances from the vantage point within each half: nearest and furthest.
    spans: tuple[tuple[float, float], ...] = ()
    halves: tuple[int, ...] = ()


def clusters(vectors: DataFrame, k: int, rounds: int, dimensions: int = 64, seed: int = 3, id_col: str = "vec_id",
             vector_col: str = "embedding") -> DataFrame:
    """Assigns every vector to the nearest of ``k`` centroids after some rounds of k-means.

    Returns ``vec_id``, ``cluster``, the squared ``distance``, its sums ``cluster_inertia``
    and ``inertia`` over the cluster and over all, and the ``centroid``.  All are in
    units of 1 / ``SCALE``.  The first centroids are the vectors whose ids hash lowest.
    Equally near centroids rank by number, and a centroid without vectors stays.

    Left out are vectors that are null or of another length, that hold null or
    non-finite components, or components of 131,072 and more, whose squared
    distances exceed 64 bits.  Repeated rows count each time.  With fewer vectors
    than ``k`` there are fewer centroids, and an empty table gives no rows.
    """
    x = F.col("vector")
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda value: value * SCALE)
    usable = (F.size(x) == dimensions) & F.forall(x, lambda value: F.abs(value) < LARGEST)
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("vector"))
                  .where(F.coalesce(usable, F.lit(False)))
                  .select("vec_id", F.transform(x, lambda value: F.floor(value).cast("long")).alias("vector")))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    centroids = np.array([row.vector for row in rows.orderBy(mark, "vector").limit(k).collect()],
                         np.int64).reshape(-1, dimensions)
    for _ in range(rounds):
        centroids = moved(rows, centroids)
    found = stored(nearest(rows, centroids))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    ends = rows.sparkSession.createDataFrame(
        [(cluster, total, sum(sums.values()), centroids[cluster].tolist()) for cluster, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", *ends.columns[1:])


def nearest(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    search = rows.sparkSession.sparkContext.broadcast((centroids, tree_of(centroids)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = searched(matrix(batch), *search.value)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(assign, "vec_id long, cluster int, distance long")


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of the vectors nearest to each centroid."""
    search = rows.sparkSession.sparkContext.broadcast((centroids, tree_of(centroids)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = matrix(batch)
            cluster, _ = searched(vectors, *search.value)
            for number in np.unique(cluster):
                sums[number] += vectors[cluster == number].sum(axis=0)
            counts += np.bincount(cluster, minlength=len(counts))
        at = np.argwhere(counts[:, None] * np.ones_like(sums) > 0).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in
                                          (at[:, 0], at[:, 1], sums[at[:, 0], at[:, 1]], counts[at[:, 0]])],
                                         ["cluster", "component", "total", "count"])

    sums = (rows.mapInArrow(add_up, "cluster int, component int, total long, count long")
            .groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("count")))
    out = centroids.copy()
    for cluster, component, total, count in sums.collect():
        out[cluster, component] = int(total) // count
    return out


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def tree_of(centroids: np.ndarray) -> list[Node]:
    """A vantage-point tree; its first node is the root."""
    tree = [Node(np.arange(len(centroids)))]
    for node in tree:  # grows while it is read
        if len(node.members) <= LEAF:
            continue
        node.vantage, rest = int(node.members[0]), node.members[1:]
        apart = np.sqrt(distances(centroids[rest], centroids[node.vantage]))
        order = np.argsort(apart, kind="stable")
        for half in np.array_split(order, 2):
            node.halves += (len(tree),)
            node.spans += ((apart[half].min(), apart[half].max()),)
            tree.append(Node(np.sort(rest[half])))
    return tree


def searched(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the one with the smallest number of several, and its distance."""
    step = max(1, TABLE // len(tree))
    parts = [best_first(vectors[start:start + step], centroids, tree) for start in range(0, len(vectors), step)]
    numbers, found = zip(*parts) if parts else ([np.empty(0, np.int32)], [np.empty(0, np.int64)])
    return np.concatenate(numbers), np.concatenate(found)


def best_first(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(centroids), np.int32)
    # how near each vector's nearest centroid in a part can be; infinite for parts that are closed
    bound = np.full((len(vectors), len(tree)), np.inf)
    bound[:, 0] = 0
    searching = np.arange(len(vectors))
    while len(searching):
        part = bound[searching].argmin(axis=1)
        open_ = bound[searching, part] <= np.sqrt(best[searching])
        searching, part = searching[open_], part[open_]
        for k in np.unique(part):
            node, rows = tree[k], searching[part == k]
            bound[rows, k] = np.inf
            for candidate in node.members if node.vantage is None else [node.vantage]:
                distance = distances(vectors[rows], centroids[candidate])
                nearer = (distance < best[rows]) | (distance == best[rows]) & (candidate < number[rows])
                best[rows[nearer]], number[rows[nearer]] = distance[nearer], candidate
            for half, (near, far) in zip(node.halves, node.spans):
                away = np.sqrt(distance)
                bound[rows, half] = np.maximum(away - far, near - away) - ROUNDING * (away + far)
    return number, best
