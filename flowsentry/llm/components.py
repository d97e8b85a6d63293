"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For each id that occurs in ``links`` (columns a, b), its ``node`` and the least id it is connected to, ``component``.

    Each round points all neighbours of a node at the least of them, first the larger
    neighbours and then the smaller ones. The rounds needed grow with the logarithm of
    the longest chain. Links with a null end are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = stored(links, "components"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(least.select("a", "least")).distinct(), "components")


def tiles(members: DataFrame, group: str, node: str, size: int) -> DataFrame:
    """``members`` dealt into tiles such that any two nodes of a group share one and no tile is large.

    A group of more than ``size`` nodes falls into ``block`` 0, 1, ... of about that size,
    and each two blocks make a ``tile``. Two nodes of one block share several tiles;
    ``home`` is true in one of them.
    """
    blocks = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, group)
        .withColumn("block", F.pmod(F.xxhash64(node), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or block <> other")
    )
    tile = F.struct(F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return dealt.withColumns({"tile": tile, "home": F.expr("other = (block + 1) % blocks")}).drop("blocks", "other")
