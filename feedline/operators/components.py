"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.sources.tables import shared_dir


def _tangled(pairs: DataFrame) -> bool:
    """Whether a node of ``u, v`` hangs on several others, or on one that hangs on a third."""
    ends = pairs.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(pairs.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up + down > 1 AND up > 0").count() > 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its smallest
    node.  Edges with a null end are ignored, and a node with only a loop is its own component.

    Alternates two steps until every node hangs on the smallest of its component: each node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones.  Both shrink a long chain to a
    fraction, so the number of steps grows with the logarithm of the longest path, and components found
    earlier, given as edges, take no step.  Each step is stored, which keeps its plan short.  Hub nodes are
    only ever aggregated or joined, never collected."""
    shared_dir(edges.sparkSession)
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while _tangled(pairs):
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    found = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return found.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
