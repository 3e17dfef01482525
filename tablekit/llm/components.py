"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablekit.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b) but the smallest of its component, which
    ``component`` names.

    Each round hooks every id to its smallest neighbour, if that is smaller than itself, and merges
    each tree that results into its root; edges between different roots make up the next round.  An
    id that was hooked is gone from later rounds, so it has one target only.  Two rounds at least
    halve the ids that are left.
    """
    ordered = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    left = stored(edges.where("a != b").select(*ordered("a", "b")).distinct(), "edges")
    levels: list[DataFrame] = []
    while not left.isEmpty():
        trees = _roots(stored(left.groupBy("a").agg(F.min("b").alias("to")), "hooks"))
        levels.append(trees)
        onward = trees.select(F.col("a").alias("_b"), F.col("to").alias("_to"))
        merged = left.join(trees, "a").join(onward, F.col("b") == F.col("_b"), "left").select("to", F.coalesce("_to", "b").alias("other"))
        left = stored(merged.where("to != other").select(*ordered("to", "other")).distinct(), "edges")
    if not levels:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    forest = levels[0]
    for trees in levels[1:]:
        forest = forest.unionAll(trees)
    return (_roots(forest) if len(levels) > 1 else forest).select(F.col("a").alias("id"), F.col("to").alias("component"))


def _roots(paths: DataFrame) -> DataFrame:
    """``paths`` (a, to; one row per a, no cycles) with ``to`` replaced by the end of its path.

    Every step halves the paths.
    """
    while True:
        onward = paths.select(F.col("a").alias("_a"), F.col("to").alias("_to"))
        longer = paths.join(onward, F.col("to") == F.col("_a"), "left")
        halved = stored(longer.select("a", F.coalesce("_to", "to").alias("to"), F.col("_a").isNotNull().alias("moved")), "paths")
        paths = halved.select("a", "to")
        if halved.where("moved").isEmpty():
            return paths
