"""Connected components of a link table too large for one machine.

Alternating large-star and small-star steps: every node hands its larger
neighbours, then its smaller ones, to its smallest neighbour.  Links turn into
stars around each component's smallest node after few steps, even for chains,
and no step gathers a node's neighbours in one place: minima are combined
before the shuffle, and joins on a hot node can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.session import ensure_checkpoint_dir


def _hand_over(links: DataFrame, to_all: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the smallest of them and the node itself."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = links.join(least, "a")
    if to_all:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select("a", F.col("m").alias("b"))).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has columns ``a`` and ``b`` (sortable, links count both ways;
    rows with nulls and links of a node to itself are ignored).  Returns
    ``node`` and ``root``; nodes without links, roots included, are left out
    only if nothing links to them.  Each step is checkpointed to the session's
    shared folder, so a lost executor costs one step at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a != b").distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _hand_over(both, to_all=True).distinct()
        links = _hand_over(links, to_all=False).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
