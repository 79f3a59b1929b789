"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import ensure_checkpoint_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_least(links: DataFrame, keep) -> DataFrame:
    """Re-hang each vertex's neighbours, as far as ``keep`` takes them, on the least vertex among them."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    hung = links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex of ``links`` (columns ``a`` and ``b``, both long).

    The component is its least vertex. Large-star and small-star steps alternate
    until no link changes, about log(n) times; a step only aggregates and joins
    on the vertex, so no component is ever gathered in one task. Links with a
    null end are ignored; a link from a vertex to itself keeps that vertex.
    """
    ensure_checkpoint_dir(links.sparkSession)
    known = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()
    before = None
    while True:
        large = _towards_least(_both_ways(known), F.col("b") > F.col("a")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _towards_least(down, F.col("b") != F.col("m")).where("a <> b").distinct().checkpoint()
        after = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        known, before = small, after
    alone = _both_ways(links.select("a", "b")).where("a IS NOT NULL AND b IS NOT NULL").select("a", F.col("a").alias("b"))
    return alone.unionByName(small).groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("component"))
