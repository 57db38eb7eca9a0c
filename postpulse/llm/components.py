"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.scratch import Scratch

#: Links that Spark may broadcast, a few megabytes in memory.
FEW = 50_000


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Each turn hangs all larger neighbours of a node on the smallest one, then
    all smaller ones, until every component is a star around its smallest
    node.  A turn is made of minimum aggregates and joins over the links, so
    no component is ever gathered in one task, and turns grow with the
    logarithm of a component's size.  More than ``FEW`` links are joined by
    sorting: their files are so small that Spark would broadcast tables which
    fill its driver's memory.
    """
    edges = scratch.save(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _fingerprint(edges)

    def beside(lowest: DataFrame) -> DataFrame:
        return lowest if before[0] <= FEW else lowest.hint("merge")

    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (
            both.where("b > a").join(beside(lowest), "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(beside(lowest), "a")
        turned = scratch.save(
            small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))).distinct()
        )
        scratch.drop(edges)
        edges, after = turned, _fingerprint(turned)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
