"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.session import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has the long columns ``a`` and ``b`` (either order, repeats and self-links
    allowed). Each round first points every node's larger neighbours at its smallest one,
    then does the same for the smaller neighbours; chains halve, so rounds grow with the
    logarithm of the longest path. All steps are aggregates and joins on node ids, every
    round is stored, and the links stop changing once each component is a star.
    """
    pairs = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct())
    before, step = None, 0
    pairs = scratch.write(f"{name}-0", pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
                   .select("p.a", "p.b").where("a <> b").distinct())
        step += 1
        pairs = scratch.write(f"{name}-{step}", smaller)
        scratch.drop(f"{name}-{step - 1}")
        after = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
