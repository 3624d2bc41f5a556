"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import shared_root


def _hang_on_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least of them all: the larger ones, or the smaller ones and the node."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if larger_only:
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    down = both.where("b < a")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    near = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its least node) for every node of ``links`` (a, b).

    Links are rehung until each component is a star around its least node, in a number of
    rounds that grows with the logarithm of its size.  Each round is saved in the checkpoint
    folder, so that a lost executor costs no earlier round.
    """
    shared_root(links.sparkSession)
    # Links are few compared with what they come from: a partition per core makes fewer shuffle files.
    cores = links.sparkSession.sparkContext.defaultParallelism
    links = links.select("a", "b").where("a != b").distinct().coalesce(cores).checkpoint()
    before = None
    while True:
        for larger_only in (True, False):
            links = _hang_on_least(links, larger_only).coalesce(cores)
        links = links.distinct().coalesce(cores).checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
