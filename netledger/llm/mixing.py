"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be copied target / size times. The expected copies
are summed up in a fixed order of the source's documents, one random offset is added, and a
document is emitted once for every whole number its own share crosses. Ordering by size
spreads the copies evenly over short and long documents, so the words taken stay within
about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.session import Scratch

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE_OF_ALL = 1.5
MOST_COPIES = 2


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE_OF_ALL,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in code-point order (null last) take the weights in turn and share ``share`` of
    all sizes. No target exceeds ``most`` times its source's size: sources are capped in the
    order in which a rising common level reaches their caps, and what they leave is shared by
    the others. Window functions here see one row per source.
    """
    place = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    cycle = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(place) - 1) % len(weights) + 1)
    capped = (sources.withColumn("weight", cycle.cast("double"))
              .withColumn("cap", F.col("source_size") * float(most)))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = rest / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = capped.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    return (levels.withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, scratch: Scratch, size: str = "size", seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    ``docs`` has ``source``, ``doc_id`` and the integer column named by ``size``. Its rows are
    sorted once across the cluster; a row's number within its source follows from its number
    within its partition and the partitions' counts, so a source that holds most rows is
    spread like any other. Rows that tie in every sorting column are alike and may swap their
    copies. Empty input gives an empty result.
    """
    totals = docs.groupBy("source").agg(F.sum(size).alias("source_size"), F.count("*").alias("source_rows"))
    totals = scratch.write("mix-sources", totals)
    targets = source_targets(totals).join(
        totals.select(F.col("source").alias("s"), "source_rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    order = ["source", size, "doc_id"]
    ranked = scratch.write("mix-ranked", docs.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    starts = (ranked.groupBy("source", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n")))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    starts = (starts.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
              .select(F.col("source").alias("_source"), "_part", "_first", "_before", "source_size", "target"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    number = F.col("_before") + F.col("_row") - F.col("_first")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    crossed = F.floor((number + 1) * expected + offset) - F.floor(number * expected + offset)
    return (ranked.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (part == F.col("_part")))
            .withColumn("copies", F.least(crossed, F.ceil(expected)).cast("long"))
            .drop("_source", "_part", "_first", "_before", "_row"))
