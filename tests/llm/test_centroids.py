"""Clusters equal those of a plain search over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from gaugeflow.llm import centroids as C


# few distinct places, so that many centroids are equally near
@pytest.mark.parametrize("k,dimensions,largest", [(1, 3, 5), (8, 64, 400), (60, 2, 3), (200, 5, 30)])
def test_search_equals_all_distances(k, dimensions, largest):
    rng = np.random.default_rng(k)
    points, vectors = (rng.integers(-largest, largest, (n, dimensions)) for n in (k, 2000))
    number, distance = C.searched(vectors, points, C.tree_of(points))
    every = ((vectors[:, None] - points[None]) ** 2).sum(-1)
    assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_clusters(spark):
    rng = np.random.default_rng(5)
    rows = [(k, (rng.normal(size=3) + k % 4).tolist()) for k in range(200)]
    odd = [(7, rows[7][1]), (None, [0.5, 0.5, 0.5]), (900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0]),
           (903, [1.0, math.nan, 2.0]), (904, [math.inf, 1.0, 2.0]), (905, [2.0e5, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = C.clusters(vectors, k=5, rounds=4, dimensions=3).collect()
    kept = rows + odd[:2]
    points = np.array([[math.floor(1024 * x) for x in vector] for _, vector in kept])
    marks = [hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest() for i, _ in kept]
    centroids = points[sorted(range(len(kept)), key=lambda k: marks[k])[:5]]
    for turn in range(5):
        every = ((points[:, None] - centroids[None]) ** 2).sum(-1)
        cluster, distance = every.argmin(1), every.min(1)
        for c in set(cluster) if turn < 4 else ():
            centroids[c] = points[cluster == c].sum(0) // (cluster == c).sum()
    want = [(i or -1, c, d, distance[cluster == c].sum(), distance.sum(), centroids[c].tolist())
            for (i, _), c, d in zip(kept, cluster, distance)]
    got = [(r.vec_id or -1, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in found]
    assert sorted(got) == sorted(want)
    assert C.clusters(vectors.limit(0), k=5, rounds=2, dimensions=3).count() == 0
