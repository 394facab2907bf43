"""Connected components of a graph of any size, by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``edges`` (``a``, ``b``).

    In each round every node hooks onto its smallest neighbour, pointers are shortened, and the graph
    shrinks to the edges between what is left. Nodes of many edges cost no more than their edges.
    """
    edges = materialize(edges.select("a", "b").where("a != b").distinct(), "edges")
    hooks = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hook = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("smallest")).select(
            "node", F.least("node", "smallest").alias("component"))
        for _ in range(2):
            hook = follow(hook, hook)
        hooks.append(hook := materialize(hook, "hooks"))
        for end in ("a", "b"):
            edges = edges.join(hook.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("component", end)
        edges = materialize(edges.select("a", "b").where("a != b").distinct(), "edges")
    return reduce(follow, hooks) if hooks else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def follow(found: DataFrame, hook: DataFrame) -> DataFrame:
    """Replace each component by what it hooks onto, if anything."""
    onto = hook.select(F.col("node").alias("via"), F.col("component").alias("onto"))
    return found.join(onto, found["component"] == onto["via"], "left").select(
        "node", F.coalesce("onto", "component").alias("component"))
