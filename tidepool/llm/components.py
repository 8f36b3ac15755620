"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import store


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or the node itself if that is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a, b``) can reach, as ``node, component``.

    Works by turns: larger neighbours are handed to a node's smallest neighbour, then smaller ones. Every
    component shrinks to a star around its smallest node in a few turns, whatever its shape.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = store(large.where("a <> b").distinct(), "links")
        least = _smallest(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
        links = store(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
