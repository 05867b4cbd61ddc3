"""The manifest equals a tree built level by level in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import manifest as M


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each leaf its siblings before and after it, level by level."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + M.ARITY, len(nodes))) for a in range(0, len(nodes), M.ARITY)]
        for run in runs:
            for k in run:
                step = "".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k)
                for leaf in below[k]:
                    paths[leaf].append(step)
        nodes, below = [digest(*(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], paths


# one leaf, whole and broken runs, several levels; more groups than one run holds
@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 1, None: 9, "B": 8, "é": 70}, {f"g{k:02}": k + 1 for k in range(11)}])
def test_equals_a_tree_in_memory(spark, sizes):
    rows = [(name, k * 7 % 1000, f"leaf {name} {k}") for name, size in sizes.items() for k in range(size)]
    rows = [(name, None if k == 0 and name == "é" else k, digest(text), "kept") for name, k, text in rows]
    found = M.manifest(spark.createDataFrame(rows, "tree string, place long, leaf string, row string"), "tree", "place")
    groups = {name: sorted((r for r in rows if r[0] == name), key=lambda r: (r[1] is not None, r[1] or 0))
              for name in sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))}
    trees = [tree([r[2] for r in group]) for group in groups.values()]
    root, upper = tree([subroot for subroot, _ in trees])
    want = {leaf: (subroot, root, path + above, kept)
            for group, (subroot, paths), above in zip(groups.values(), trees, upper)
            for (_, _, leaf, kept), path in zip(group, paths)}
    folded = M.folded(F.col("leaf"), F.col("path"))
    got = found.select("*", folded.alias("folded"), M.siblings_digest(F.col("path")).alias("proof")).collect()
    assert {r.leaf: (r.subroot, r.root, list(map(tuple, r.path)), r.row) for r in got} == want
    assert all(r.folded == root and r.proof == digest(*(a + b for a, b in r.path)) for r in got)


def test_changed_rows_lead_to_another_root(spark):
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, ""), (3, "")], "id long, text string")
    leaves = rows.select("*", F.lit("all").alias("part"), M.leaf_digest(F.col("id"), F.col("text")).alias("leaf"))
    found = M.manifest(leaves, "part", "id")
    changed = M.leaf_digest(F.col("id"), F.coalesce("text", F.lit("")))
    same = found.select("id", (M.folded(changed, F.col("path")) == F.col("root")).alias("same")).collect()
    assert sorted(map(tuple, same)) == [(1, True), (2, False), (3, True), (3, True)]
    assert {r.leaf for r in leaves.where("id = 1").collect()} == {digest("1:1", "1:x")}
    assert M.manifest(leaves.limit(0), "part", "id").count() == 0
