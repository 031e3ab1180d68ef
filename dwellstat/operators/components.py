"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.plans.workspace import work_root


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, root): the smallest node that each linked node reaches.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. This needs about log(n) rounds, each of them joins and sums with
    partial results, and every round is written to the session's shared checkpoint folder. Links to
    itself and links with a missing end are left out, so nodes that have no others do not appear.
    """
    work_root(links.sparkSession)
    state = lambda t: t.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    pairs = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull()).where("a != b").distinct().checkpoint())
    before = state(pairs)
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        pairs = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(least.select("a", F.col("m").alias("b"))).where("a != b").distinct().checkpoint())
        after = state(pairs)
        if after == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
