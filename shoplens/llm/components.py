"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (src, dst: long) with the smallest node it reaches.

    Returns (node, component).  Each pass hangs all larger neighbours of a node
    on its smallest neighbour and then does the same for the smaller ones, which
    turns every component into a star in a number of passes that grows with the
    logarithm of its size.  Each pass is written to the checkpoint folder, so a
    lost executor costs one pass at most.  Links with a null end are ignored, and
    an empty table gives an empty one.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _oriented(links.where("src is not null and dst is not null")).checkpoint()
    before = _summary(edges)
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        hung = (both.join(both.groupBy("high").agg(F.min("low").alias("least")), "high")
                    .where("low > high").select("low", F.least("high", "least").alias("least")))
        hung = _oriented(hung)
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        edges = _oriented(hung.join(least, "high").select("low", "least").union(least)).checkpoint()
        after = _summary(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _oriented(pairs: DataFrame) -> DataFrame:
    a, b = pairs.columns
    return (pairs.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                 .where("high > low").distinct())


def _summary(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())
