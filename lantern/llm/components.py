"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lantern.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node that links reach.

    Each round points the larger neighbours of a node to its smallest one,
    then its smaller neighbours likewise, so paths shorten by half or more.
    Minima are aggregated before they are joined back, and stars are joined by
    their many ends, so a component of any size stays spread out.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = materialize(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        # Larger neighbours b of a now hang from the smallest neighbour of a.
        hung = pairs.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        joined = hung.join(least, "a")
        short = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Digested as they are written; a retried task can at most cost another round.
        digest = Observation()
        sums = F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")
        pairs = materialize(short.union(least).distinct().observe(digest, *sums), "links")
        now = digest.get
        if now == before:
            ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return ends.union(pairs.select("b", "b")).distinct()
        before = now


def merge_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components `found` (node, component) after more links (a, b) between their nodes or others.

    Only components that the new links touch are gone through again.
    """

    def of(links: DataFrame, end: str) -> DataFrame:
        placed = links.join(found.toDF(end, "component"), end, "left")
        return placed.withColumn(end, F.coalesce("component", end)).drop("component")

    joined = connected_components(of(of(links, "a"), "b")).toDF("component", "whole")
    nodes = found.join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
    # Nodes that had no component yet are named by themselves in the new links.
    return nodes.union(joined.join(found.select(F.col("node").alias("component")), "component", "left_anti"))
