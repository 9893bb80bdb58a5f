"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import settle


def _stars(links: DataFrame) -> DataFrame:
    """Each node ``u`` of ``links`` (``u``, ``v``) hands its smallest neighbour to the other ones."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(lowest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of ``links`` but the smallest.

    ``links`` has two columns of one orderable type, ``u`` and ``v``, in any direction and with
    repeats.  Large-star and small-star steps alternate until the graph is a set of stars, each
    around its smallest node; that takes few rounds even for long chains.  Minima are aggregated
    before each shuffle, so a node with very many links does not gather them in one task.
    """
    links = settle(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both).where("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()
        near = _stars(large)
        small = near.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(near.select("u", F.col("low").alias("v")))
        links = settle(small.distinct())
        found = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = found
