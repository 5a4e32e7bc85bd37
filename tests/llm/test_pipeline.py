"""The stages of the corpus pipeline on a small corpus whose extra columns have awkward names."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

CLASHING = ["target", "source_size", "removed", "doc", "score", "lang_pred", "copies", "rejected", "a.b", "numbers"]


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    return docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in CLASHING})


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_leave_other_columns_alone(spark, small_dir, corpus, stage):
    kept = stage(spark, corpus, small_dir)
    assert kept.columns == corpus.columns
    rows = kept.select("doc_id", *[F.col(f"`{name}`") for name in CLASHING]).collect()
    assert len(rows) > 500
    assert all(value == f"{name}{row['doc_id']}" for row in rows for name, value in zip(CLASHING, row[1:], strict=True))
    assert stage(spark, corpus.limit(0), small_dir).count() == 0


def test_whole_pipeline_packs_what_the_stages_keep(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert pieces.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0
    sizes = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert sizes.where("n > 1024").count() == 0 < sizes.count()
