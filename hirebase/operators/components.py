"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node
it knows; a small-star step does so with the smaller neighbours.  Alternating
them turns each component into a star around its smallest node in a number of
rounds that grows with the logarithm of the longest chain.  Rounds are joins
and aggregations over the edges, checkpointed to the shared checkpoint folder,
so a lost executor only costs the current round.  No component is collected
into one task or the Spark driver, which reads one row per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first())


def star_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node but the smallest of each component of two or more.

    ``edges`` has columns ``a, b`` (orderable, of one type); direction and
    repeats don't matter, edges with a NULL end are ignored.  ``label`` is the
    smallest node of the component.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
             .distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        lowest = both.groupBy("node").agg(F.min("parent").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.join(lowest, "node").where("parent > node")
                 .select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct())
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "node")
        edges = (small.where("parent > low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
                 .union(lowest).distinct().checkpoint())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.withColumnRenamed("parent", "label")


def min_label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has column ``node`` (distinct, orderable); ``links`` has ``node``
    and ``key``: nodes sharing a key are connected.  Returns ``node, label``.
    A key's nodes are linked to the smallest of them, so the number of edges
    stays that of the links however many nodes share a key.
    """
    lowest = links.groupBy("key").agg(F.min("node").alias("low"))
    labels = star_components(links.join(lowest, "key").select(F.col("node").alias("a"), F.col("low").alias("b")))
    return (nodes.select("node").join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))
