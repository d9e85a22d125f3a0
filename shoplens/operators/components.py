"""Connected components of links between nodes, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.operators.joins import find_hot_keys, join_hot_keys_apart
from shoplens.sources.tables import written


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``edges``, a plain scan, with ``low``: the smallest neighbour ``b`` of each node ``a``.

    Smallest neighbours are found with map-side minima. Nodes with a large share of the edges get
    theirs by broadcast, so that no task has to gather all edges of such a node.
    """
    lows = edges.groupBy("a").agg(F.min("b").alias("low"))
    return join_hot_keys_apart(edges, lows, "a", find_hot_keys(edges, "a"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``a`` and ``b`` (long) -> ``node``, ``component``.

    A component is named by its smallest node. Large-star and small-star steps alternate:
    each hangs the neighbours of a node on the smallest of them until every component is a
    star, which takes a few rounds even for long chains. Links may repeat or point to their own
    node, which then needs another link to be in a component; an empty input gives an empty result.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = written(_with_smallest(both).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "links")
        hung = _with_smallest(large)
        small = (hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(hung.where("b = low").select("a", "b")).distinct())
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
