"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id of `edges` (columns a and b, longs): the smallest id reachable.

    Every round first links each id's larger neighbours, then its smaller ones, to the smallest id
    around, until nothing changes: the number of rounds grows with the logarithm of a component's size.
    Every round is checkpointed in the shared folder, so a lost executor costs one round at most. An id
    with very many neighbours is summed up before it moves and its links are spread by skew handling.
    """
    shared_dir(edges.sparkSession)

    def star(links: DataFrame, larger: bool) -> DataFrame:
        """Links (u, v) with u > v become (v', smallest neighbour of u) for the larger or smaller v'."""
        if larger:
            both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        else:
            both = links
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        joined = both.join(least, "u")
        moved = joined.where(F.col("v") > F.col("u")) if larger else joined
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
        if not larger:
            out = out.unionByName(least.select("u", F.col("m").alias("v")))
        return out.where(F.col("u") != F.col("v")).distinct()

    a, b = F.col("a"), F.col("b")
    links = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        links = star(star(links, larger=True), larger=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
