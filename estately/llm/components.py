"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estately.llm.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the least node around it."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u > v").union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """For links ``u`` > ``v`` between integer nodes, each node ``u`` with the least node
    ``v`` of its component; the least nodes themselves are not listed.

    Every step is a grouped minimum and a join, so a node with very many links is combined
    before the shuffle and its join can be split. Steps repeat until the links stay the same,
    which takes about as many as the logarithm of the longest chain.
    """
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    links = written(links.where("u > v").distinct(), "links")
    before = state(links)
    while before[0]:
        links = written(_small_star(_large_star(links)), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links
