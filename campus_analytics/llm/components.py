"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.workspace import shared_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that lost executors cost nothing."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected to it, for every node of ``edges`` (a, b) but the roots.

    Alternating stars: every node hands its larger neighbours, then its smaller
    ones, to the smallest neighbour. The table never holds more rows than there are edges,
    and after a few steps, growing with the logarithm of the longest path, every
    node hangs on its root.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links.distinct())
    state = None
    while (now := _fingerprint(links)) != state:
        state = now
        links = saved(_small_star(_large_star(links)))
    return links.toDF("node", "root")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    others = links.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.union(smallest.toDF("a", "b")).distinct()
