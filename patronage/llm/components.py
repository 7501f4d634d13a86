"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): each linked node and the smallest node it can reach.

    Large-star and small-star steps alternate: every node points its
    neighbours at the smallest node it knows, until all links are stars.
    Each step takes per-node minima, which combine before the shuffle, and a
    join that Spark can split, so nodes with very many links are no burden.
    Links with a null end and links of a node to itself are ignored.
    """
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    stars = written(links.where(F.col(a) != F.col(b)).select(high, low).distinct())
    while not _all_stars(stars):
        stars = written(_small_star(_large_star(stars)).distinct())
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or is only a smaller neighbour itself."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node among it and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("to")).union(links.select(F.col("low"), F.col("high")))
    least = both.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("node", "to").alias("low"))
    return both.where("to > node").join(least, "node").select(F.col("to").alias("high"), "low")


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.select("high", "least"))
