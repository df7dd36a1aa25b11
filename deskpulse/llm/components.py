"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (columns ``a``, ``b``): ``node, component``.

    Each round merges every node into its smallest neighbour and keeps the
    edges between what remains, so the number of nodes at least halves; the
    merges are then followed to the end.  Nothing but a count reaches the
    driver.  Nodes that only link to themselves are left out.
    """
    shared_dir(edges.sparkSession)
    left = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    rounds = []
    while not left.isEmpty():
        ends = left.select(F.col("b").alias("node"), F.col("a").alias("other")).union(left.select("a", "b"))
        parents = ends.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("parent")).checkpoint()
        rounds.append(parents)
        ups = [parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_up")) for c in ("a", "b")]
        moved = left.join(ups[0], "a").join(ups[1], "b").where("a_up != b_up")
        left = moved.select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b")).distinct().checkpoint()
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(found: DataFrame, parents: DataFrame) -> DataFrame:
        up = parents.select(F.col("node").alias("component"), "parent")
        return found.join(up, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))

    return reduce(follow, rounds[1:], rounds[0].select("node", F.col("parent").alias("component")))
