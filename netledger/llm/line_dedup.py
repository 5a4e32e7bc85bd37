"""Removal of runs of lines that repeat across a corpus.

The non-blank lines of all documents, in document order, form one sequence of line ids.
Prefix doubling ranks its suffixes: two suffixes have equal rank in round k if their first
2^k lines agree, and a rank is the first place where these lines occur. Suffixes of equal
rank are the intervals of the suffix array whose common prefix is at least that long. They
show every run of ``min_words`` or more words that occurred before; overlapping runs join up
to maximal ones, and all but the first copy are deleted. A run that overlaps its own first
copy belongs to it and stays. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.session import Scratch

MIN_WORDS = 50
WORDS = r"[^\x20\x09-\x0D]+"


def _document() -> Column:
    """Rows with the same doc_id and text count as one document."""
    return F.xxhash64("doc_id", "text")


def numbered_lines(docs: DataFrame, scratch: Scratch, min_words: int) -> DataFrame:
    """One row per non-blank line: its number ``at`` in the sequence of all lines, its place
    in the text, its hash, and the shortest run of ``min_words`` words that starts
    (``ahead``) or ends (``back``) with it, in lines; null where the text has too few left."""
    lines = (docs.where("text is not null")
             .select("doc_id", _document().alias("doc"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .select("doc_id", "doc", "place", F.xxhash64("line").alias("id"),
                     F.regexp_count("line", F.lit(WORDS)).alias("words"))
             .where("words > 0"))
    # Stored before sorting, which reads its input twice: texts are split once.
    lines = scratch.write("hashed-lines", lines).repartitionByRange("doc_id", "doc")
    # A text that occurs twice under one doc_id would give every line twice.
    once = Window.partitionBy("doc_id", "doc").orderBy("place")
    lines = lines.withColumn("_same", F.lag("place").over(once)).where("_same is null or _same <> place")
    lines = lines.withColumn("after", F.sum("words").over(once)).withColumn("before", F.col("after") - F.col("words"))
    by_start, by_end = Window.partitionBy("doc_id", "doc").orderBy("before"), Window.partitionBy("doc_id", "doc").orderBy("after")
    ahead, back = by_start.rangeBetween(0, min_words - 1), by_end.rangeBetween(1 - min_words, 0)
    return (lines.withColumn("ahead", F.when(F.sum("words").over(ahead) >= min_words, F.count("*").over(ahead)))
            .withColumn("back", F.when(F.sum("words").over(back) >= min_words, F.count("*").over(back)))
            .sortWithinPartitions("doc_id", "doc", "place")
            .select(F.monotonically_increasing_id().alias("at"), "doc", "place", "id", "ahead", "back"))


def _ranked(rows: DataFrame, *keys: str) -> DataFrame:
    """Give rows with equal keys their smallest ``at`` as ``rank``; drop keys that occur once."""
    groups = rows.groupBy(*keys).agg(F.min("at").alias("rank"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(groups, list(keys)).drop(*keys)


def repeated_runs(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Runs of at least the minimal words that occurred before: ``doc``, ``first`` and ``last``
    place in the text, with overlapping and adjoining ones joined."""
    level = scratch.write("rank-0", _ranked(lines.select("at", "doc", "id"), "id"))
    runs = (lines.where("ahead is not null").select("at", F.col("ahead").alias("n"))
            .unionByName(lines.where("back is not null").select((F.col("at") - F.col("back") + 1).alias("at"),
                                                                F.col("back").alias("n"))).distinct())
    runs = scratch.write("runs", runs.join(level.select("at"), "at", "left_semi"))
    longest = runs.agg(F.max("n")).first()[0] or 0
    found, round_ = None, 0
    while longest:
        width = 1 << round_
        ends = level.select((F.col("at") + width).alias("at"), F.col("rank").alias("tail"))
        # Two overlapping stretches of 2^k lines decide whether runs of n lines are equal.
        here = (runs.where(F.col("n").between(width, 2 * width - 1))
                .join(level.select("at", F.col("rank").alias("head")), "at")
                .withColumn("end", F.col("at") + F.col("n"))
                .join(ends.withColumnRenamed("at", "end"), "end")
                .select("at", "n", "head", "tail"))
        later = _ranked(here.withColumn("length", F.col("n")), "length", "head", "tail").where("at >= rank + n").select("at", "n")
        later = scratch.write(f"later-{round_}", later)
        found = later if found is None else found.unionByName(later)
        if longest < 2 * width:
            break
        pairs = (level.join(level.select((F.col("at") - width).alias("at"), F.col("doc").alias("next_doc"),
                                         F.col("rank").alias("tail")), "at")
                 .where("doc = next_doc").select("at", "doc", F.col("rank").alias("head"), "tail"))
        level = scratch.write(f"rank-{round_ + 1}", _ranked(pairs, "head", "tail"))
        scratch.drop(f"rank-{round_}")
        round_ += 1
    if found is None:
        return lines.select("doc", F.col("place").alias("first"), F.col("place").alias("last")).limit(0)
    # Spans in line numbers, joined where they touch, then as places in the text.
    spans = found.select("at", (F.col("at") + F.col("n") - 1).alias("to"))
    starts = lines.select("at", "doc", F.col("place").alias("first"))
    stops = lines.select(F.col("at").alias("to"), F.col("place").alias("last"))
    spans = spans.join(starts, "at").join(stops, "to")
    earlier = Window.partitionBy("doc").orderBy("at", "to").rowsBetween(Window.unboundedPreceding, -1)
    islands = spans.withColumn("new", (F.col("at") > F.coalesce(F.max("to").over(earlier) + 1, F.lit(-1))).cast("int"))
    islands = islands.withColumn("run", F.sum("new").over(Window.partitionBy("doc").orderBy("at", "to")))
    return islands.groupBy("doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def remove_repeated_lines(docs: DataFrame, scratch: Scratch, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from ``text`` the lines of repeated runs and add ``removed``, their places.

    ``removed`` lists (first, last) line numbers from 0, in order; it is empty for a text that
    stays as it is, null texts included. The first copy in order of doc_id is kept. A text may
    end up empty. Rows that repeat doc_id and text are one document and get the same result.
    """
    lines = scratch.write("lines", numbered_lines(docs.select("doc_id", "text"), scratch, min_words))
    scratch.drop("hashed-lines")
    runs = (repeated_runs(lines, scratch).groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed")))
    joined = docs.withColumn("doc", _document()).join(runs, "doc", "left").drop("doc")
    kept = F.filter(F.split("text", "\n"), lambda line, place: ~F.exists(
        "removed", lambda run: place.between(run["first"], run["last"])))
    return (joined.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed", F.coalesce("removed", F.array().cast("array<struct<first:int,last:int>>"))))
