"""Connected components of a graph held as a table of links.

Large-star and small-star steps take turns. A large-star step ties each node's
larger neighbours to the smallest node around it, a small-star step does so with
the node itself and its smaller neighbours. Every component ends as a star around
its smallest node after a number of rounds that grows with the logarithm of its
size, also for long chains. Both steps are grouped minimums, which aggregate
partially, and joins, so a node with very many links is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_folder


def large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    return both.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached, of each id that has a link.

    ``links`` has two columns of whole numbers; a link may stand in either
    order or repeat, and links with a null or to itself say nothing. Each round is
    checkpointed to the session's shared folder.
    """
    shared_folder(links.sparkSession)
    a, b = (F.col(c).cast("long") for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("real")).filter("real")
    stars = stars.select("high", "low").distinct().checkpoint()
    # A star has one link for each node but its smallest, and none leads from a node that others lead to.
    before = None
    while True:
        summary = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if summary == before or not summary[0]:
            break
        before = summary
        stars = small_star(large_star(stars)).checkpoint()
    roots = stars.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)
