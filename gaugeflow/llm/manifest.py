"""Merkle manifest of a table: one digest vouches for every row.

Every row is a leaf.  The leaves of a group form a tree, and the roots of all
groups form one more.  Up to ``ARITY`` neighbouring nodes share a parent, whose
digest covers theirs.  A row's path holds the digests of its siblings, level by
level; with them alone anyone can compute the root from the row, and so tell
whether the row was changed.

At each level, fixed-offset lag and lead columns supply a node's siblings, and
the first child of each run hashes the parent.  Windows span ``BLOCK`` places, so
neither a large group nor a large level meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

ARITY = 8
#: Places in one window; a multiple of ``ARITY``, so that no run is cut.
BLOCK = 64 * ARITY
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row.  A value counts with its length, so values cannot run into each other.

    Null differs from every text, the empty one included.
    """
    texts = [value.cast("string") for value in values]
    return digest(*(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text), F.lit(":"), text))
                    for text in texts))


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    levels = F.transform(path, lambda level: F.concat(level["before"], level["after"]))
    return digest(F.array_join(levels, ""))


def manifest(leaves: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to every row.

    The leaves of a group ascend by ``order_col``, equal ones by their digests, and
    groups ascend by name; null comes first in both.  Repeated rows are leaves of
    their own.  A path has one entry for each level at which the node has a parent,
    with its siblings ``before`` and ``after`` it.  The subroot of a single leaf is
    the leaf, and an empty table gives no rows.
    """
    # stored, because sorting reads its input twice
    rows = stored(leaves.select(F.struct(*leaves.columns).alias("row"), F.col(group_col).alias("tree_name"),
                                F.col(order_col).alias("rank"), F.col(leaf_col).alias("node")))
    numbered = places(rows, ["tree_name"], ["rank", "node"])
    subroots, levels = grown(numbered)
    tops, upper = grown(places(subroots.select(F.col("tree").alias("rank"), "node"), [], ["rank"]))
    roots = descended(tops.select("tree", F.lit(0).cast("long").alias("place"),
                                  F.struct(F.col("node").alias("root")).alias("above"),
                                  F.array().cast(PATH).alias("path")), upper, ["rank", "node"])
    ends = roots.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("place"),
                        F.struct("above.root", F.col("node").alias("subroot")).alias("above"), "path")
    found = descended(ends, levels, ["row"])
    return found.select("row.*", "above.subroot", "above.root", "path")


def places(nodes: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Adds the tree of each row, its place there from 0, and the size of that tree.

    Trees are numbered in order of their groups.  The rows are written in order
    first.  A place is the row's place in its task plus the rows of earlier tasks,
    so only one row for each task and group is ever summed up.
    """
    # task number above the lowest 33 bits, place in the task below
    ordered = stored(nodes.orderBy(*groups, *order).withColumn("written", F.monotonically_increasing_id()))
    task = F.shiftright("written", 33)
    runs = ordered.groupBy(task.alias("task"), *groups).agg(F.min("written").alias("first"),
                                                            F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy(*groups)
    before = F.sum("rows").over(tree.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("task", *(F.col(name).alias(f"run_{name}") for name in groups), "first",
                       F.min("first").over(tree).alias("tree"), F.sum("rows").over(tree).alias("size"),
                       F.coalesce(before, F.lit(0)).alias("before"))
    same = task == F.col("task")
    for name in groups:
        same &= F.col(name).eqNullSafe(F.col(f"run_{name}"))
    place = F.col("before") + F.col("written") - F.col("first")
    return ordered.join(runs, same).select(*nodes.columns, "tree", place.alias("place"), "size")


def grown(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The top node of every tree, and all levels below it from the leaves up."""
    levels, nodes = [], leaves
    height = levels_above(leaves.agg(F.max("size")).first()[0] or 0)
    for _ in range(height):
        levels.append(nodes)
        first = with_siblings(nodes).where(F.col("place") % ARITY == 0)
        parent = F.when(F.col("size") > 1, digest(F.col("node"), F.col("after"))).otherwise(F.col("node"))
        nodes = stored(first.select("tree", F.expr(f"place div {ARITY}").alias("place"),
                                    F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size"),
                                    parent.alias("node")))
    return nodes, levels or [leaves]


def levels_above(size: int) -> int:
    height = 0
    while size > 1:
        size, height = -(-size // ARITY), height + 1
    return height


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds the digests of the siblings ``before`` and ``after`` each node, end to end."""
    near = f"over (partition by tree, place div {BLOCK} order by place)"
    slot = f"place % {ARITY}"
    before = [f"case when {slot} >= {k} then lag(node, {k}) {near} end" for k in range(ARITY - 1, 0, -1)]
    after = [f"case when {slot} + {k} < {ARITY} and place + {k} < size then lead(node, {k}) {near} end"
             for k in range(1, ARITY)]
    return nodes.selectExpr("*", f"concat_ws('', {', '.join(before)}) as before",
                            f"concat_ws('', {', '.join(after)}) as after")


def descended(tops: DataFrame, levels: list[DataFrame], keep: list[str]) -> DataFrame:
    """Passes what is known ``above`` each top node down to its leaves, with the path that leads up.

    A tree that is lower than others has its top on several levels; nothing is
    added to the path there.
    """
    for number, nodes in reversed(list(enumerate(levels))):
        columns = keep if number == 0 else []
        here = with_siblings(nodes).withColumn("parent", F.expr(f"place div {ARITY}"))
        parents = tops.select("tree", F.col("place").alias("parent"), "above", F.col("path").alias("rest"))
        step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(PATH))
        tops = (here.join(parents, ["tree", "parent"])
                .select("tree", "place", *columns, "above", F.concat(step, "rest").alias("path")))
    return tops
