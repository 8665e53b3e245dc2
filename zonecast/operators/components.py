"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.storage import written


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns ``a`` and ``b`` of one sortable type; loops, repeats and rows
    with a null count for nothing.  Returns ``node`` and ``component``, the smallest node
    that can be reached.

    Every pass merges each node into the neighbour with the most links, of equal
    ones the first in an order drawn anew by hashing.  So a star collapses in one
    pass however large it is, and a chain shrinks by a constant factor.
    """
    edges = written(_tidy(links), "links")
    merged = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        degrees = both.groupBy(F.col("a").alias("b")).agg((-F.count("*")).alias("rank"))
        first = F.min(F.struct("rank", F.xxhash64("b", F.lit(turn)).alias("order"), F.col("b").alias("node")))
        own = F.struct(F.col("own_rank").alias("rank"), F.xxhash64("a", F.lit(turn)).alias("order"), F.col("a").alias("node"))
        best = both.join(degrees, "b").groupBy("a").agg(first.alias("first"), (-F.count("*")).alias("own_rank"))
        step = written(best.select(F.col("a").alias("node"), F.least("first", own)["node"].alias("into")), "merges")
        merged = step if merged is None else written(_follow(merged, step, "into"), "merged")
        edges = written(_tidy(_follow(_follow(edges, step, "a"), step, "b")), "links")
    if merged is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = merged.groupBy("into").agg(F.least(F.min("node"), F.col("into")).alias("component"))
    return merged.join(written(smallest, "smallest"), "into").select("node", "component")


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(rows: DataFrame, step: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``column`` replaced by what its node was merged into."""
    step = step.select(F.col("node").alias("merged_node"), F.col("into").alias("merged_into"))
    return rows.join(step, rows[column] == step["merged_node"], "left").select(
        *(F.coalesce("merged_into", column).alias(column) if c == column else c for c in rows.columns)
    )
