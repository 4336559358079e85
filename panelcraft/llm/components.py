"""Connected components of a large graph, as a few joins and aggregations per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node: (node, component), the smallest node it is linked to.

    ``edges`` has columns a and b.  Null ends and loops are ignored.  Large-star and small-star steps
    alternate until no edge changes; each hangs nodes directly below the smallest neighbour, so long
    chains shorten quickly.  Edges are written to the checkpoint folder after each round.  Minima are
    aggregated before the shuffle and the joins back may be split, so a hub is spread over tasks.
    """
    edges = edges.where("a is not null and b is not null and a <> b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one, or to the node if that is smaller."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a")
    return joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct()
