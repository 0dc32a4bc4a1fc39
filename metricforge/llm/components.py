"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its smallest neighbour."""
    both = edges.select("hi", "lo").union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy(F.col("hi").alias("u")).agg(F.least("u", F.min("lo")).alias("m"))
    out = both.join(least, both.hi == least.u).where("lo > u")
    return out.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    moved = (edges.join(least, edges.hi == least.u).where("lo > m")
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return moved.union(least.select(F.col("u").alias("hi"), F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node of its component) for
    every node of ``edges``, whose columns ``hi`` > ``lo`` are its links.

    Alternating large-star and small-star steps turn every component into a
    star around its smallest node in a logarithmic number of steps, with no
    more links than at the start. Every round is checkpointed, so a lost
    executor costs one round at most; the rounds end when the links no longer
    change. Components without a link have no row.
    """
    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()

    edges = edges.distinct().checkpoint()
    seen = mark(edges)
    while seen[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = mark(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
