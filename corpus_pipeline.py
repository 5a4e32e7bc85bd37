"""From raw documents to packed training windows.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and works on all
documents its predecessor kept; all but the last return the columns of ``documents``.
``run`` stores every step's result and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netledger.llm import language, line_dedup, mixing, packing, shingle_join
from netledger.session import Scratch


def narrowed(docs: DataFrame, *needed: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with the needed columns and all others in one struct, out of the way of columns
    that a stage adds; and what to select in the end to have the columns back."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    packed = docs.select(*needed, F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    return packed, [F.col(c) if c in needed else F.col(f"_others.`{c}`") for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; texts without letters go as well. If no
    document names its language, none can be learned, and all with letters stay."""
    model = language.learned_language_model(docs)
    if not model.languages:
        return docs.where(language.has_letters())
    texts, columns = narrowed(docs, "doc_id", "text")
    return language.apply_language_model(texts, model).where("not rejected").select(*columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of 50 or more words that an earlier document has too. Documents of which
    nothing is left go; ``n_chars`` follows the text."""
    texts, columns = narrowed(docs, "doc_id", "text", "n_chars")
    cleaned = line_dedup.remove_repeated_lines(texts, Scratch(spark))
    return (cleaned.where((F.size("removed") == 0) | F.col("text").rlike(mixing.WORD))
            .withColumn("n_chars", F.when(F.size("removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
            .select(*columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates, and one of repeated rows.
    Documents without an id cannot be compared and stay."""
    found = shingle_join.link_documents(docs, Scratch(spark))
    first = found.where("component_id = doc_id").select("doc_id").distinct()
    repeats = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    texts, columns = narrowed(docs, "doc_id", "text")
    kept = (texts.join(first, "doc_id", "left_semi").withColumn("_repeat", F.row_number().over(repeats))
            .where("_repeat = 1").select(*columns))
    return kept.union(docs.where("doc_id is null"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target share of the words."""
    texts, columns = narrowed(docs, "doc_id", "source", "text")
    sized = texts.withColumn("_size", mixing.word_count("text"))
    mixed = mixing.mix_sources(sized, Scratch(spark), size="_size")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*columns)


def packed_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token windows for training: one row per piece of a document, with its token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate documents", one_of_each_group),
    ("source mixing", mixed_sources),
    ("packing", packed_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``; returns the packed pieces."""
    docs, scratch = spark.read.parquet(f"{tables_dir}/documents.parquet"), Scratch(spark)
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(f"stage-{number}", stage(spark, docs, tables_dir))
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
