"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it reaches.

    Two steps alternate until nothing changes: first every node links its
    larger neighbours to the smallest node around it, then its smaller ones.
    Each step keeps the components and the number of links, so a node with a
    great many neighbours costs no more than its links, and long chains shrink
    fast.  Minima are taken before the shuffle, and every round is written to
    the checkpoint folder, so lost executors repeat one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        outward = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = outward.distinct()
        around = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(around, "a")
        inward = inward.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            inward.select("a", F.col("least").alias("b"))
        )
        links = inward.where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
