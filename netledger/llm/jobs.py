"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job takes ``(spark, tables_dir)`` and returns one table with the columns its docstring
names. Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.llm import (
    language,
    line_dedup,
    mixing,
    nearest,
    packing,
    passages,
    quality,
    shingle_join,
    token_counts,
    url_filter,
    vector_dedup,
)
from netledger.session import Scratch

#: The crawl policy: which sites and sections may be used.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of them, by hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every 50th: query_id, rank, vec_id, score (cosine)."""
    table = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_neighbours(table.where("vec_id % 50 = 0"), table, Scratch(spark), k=5)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters the training mix: doc_id, size, source_size and target
    of its source in words, and the words taken, copies counted."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    return (mixing.mix_sources(sized, Scratch(spark))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, rejected."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify_language(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors (cosine from 0.95): vec_id, n_links, component_id, kept."""
    return vector_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), Scratch(spark))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document: doc_id, n_bytes, n_tokens, over_limit (over 4,096 tokens)."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return (token_counts.count_tokens(docs, _tokenizer("piece_bpe_32k.model"))
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training windows; see
    ``packing.pack_documents``. The token ids are given by their checksum ids_crc32."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length", "step_group")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl policy lets a page in: page_id, host, path, rule, verdict."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    rules = url_filter.rule_table(spark, URL_RULES)
    return url_filter.judge_urls(pages, rules, Scratch(spark)).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 good, 0 bad)."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(~held_out())
    return quality.score_quality(docs, labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred before: doc_id, the text kept,
    the removed line ranges and how many lines they hold."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    lines = F.aggregate("removed", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    return (line_dedup.remove_repeated_lines(docs, Scratch(spark))
            .select("doc_id", "text", "removed", lines.alias("removed_lines")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id."""
    return shingle_join.link_documents(_table(spark, tables_dir, "documents"), Scratch(spark))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has: doc_id, n_words,
    n_removed and kept_sha256, the digest of the words kept."""
    docs = _table(spark, tables_dir, "documents")
    return (passages.remove_repeated_passages(docs, Scratch(spark))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
