"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, for every node of ``links``.

    ``links`` has columns ``a`` and ``b``. Each round points neighbours of a node at the least of
    them, first the larger neighbours and then the smaller ones, until every component is a star
    around its least node; this takes few rounds even for long chains. ``store`` writes each
    round's links, so that a lost executor costs one round at most. A node with very many links
    never meets them in one task: minima are taken before the shuffle, and the joins can be split.
    """
    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct())
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(least(both), "a").where(F.col("b") > F.col("a")) \
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        smaller = larger.distinct()
        smaller = smaller.join(least(smaller), "a")
        edges = store(smaller.select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("e")).select("e.a", "e.b").where("a != b").distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
