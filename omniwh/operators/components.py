"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.session import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(id, component) for every id with a link to another one; ids are numbers or text.

    ``component`` is the smallest id that links lead to, the id itself included.
    Each round hangs every node's larger neighbours on its smallest one, so that
    components shrink to stars in a number of rounds that grows with the
    logarithm of their size. Rounds are written to the shared checkpoint folder;
    the driver only sees a count and a checksum. Null ids link with nothing.
    """
    edges = stored(links.where(F.col(left) != F.col(right))
                        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                        .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return (both.join(lowest, "u").where("v > u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).distinct()
