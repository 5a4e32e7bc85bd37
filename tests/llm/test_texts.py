"""Language, quality, token counts, packing and mixing on small rows made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from netledger.llm import jobs, language, mixing, packing, quality, token_counts, utf8
from netledger.session import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up texts with odd white space, a special string, one endless word and no letters.
ODD = ["", None, " ", "a  b\n\n c <|endoftext|> x<|endoftext|>y   z ", "x" * 70_000, "\t\t12 34", "Ünïcode 日本語 🙂\r\n",
       "word " * 30_000, "▁a ▁ b", "it's\nwe'd\n\n"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None, None, None) for i, text in enumerate(ODD)] + [(None, "a b", "en", "s", 3), (0, "", None, None, None)]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("kept out of the way"))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_hashes_depend_on_the_word_alone():
    column = pa.array(["One two", None, "", "one", "TWO\ttwo é"])
    hashes, starts = utf8.word_hashes(*utf8.text_bytes(column))
    assert np.diff(starts).tolist() == [2, 0, 0, 1, 3]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] == hashes[4] != hashes[5]
    long = "ab " * utf8.CHUNK_BYTES
    hashes, _ = utf8.word_hashes(*utf8.text_bytes(pa.array([long, "x" * (3 * utf8.CHUNK_BYTES) + " ab"])))
    assert len(set(hashes[:-2].tolist())) == 1 and hashes[-1] == hashes[0] != hashes[-2]


def test_token_counts_equal_those_of_whole_texts(odd_docs):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = token_counts.count_tokens(odd_docs, tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        text = row["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
        assert row["over_limit"] == (row["n_tokens"] > 4096)


def test_packing_holds_every_token_once_with_little_padding(odd_docs, small_dir, spark):
    model = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack_documents(odd_docs.where("doc_id > 0"), tokenizer("byte_bpe_50k.tiktoken")).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*model.encode(ODD[doc] or "", add_special_tokens=False).ids, 0]
        assert (own.doc_tokens == len(ids)).all() and (own.length.cumsum() - own.length == own.start).all()
    packed = jobs.packed_documents(spark, small_dir).toPandas()
    padding = 0
    for _, window in packed.sort_values("offset").groupby("sequence_id"):
        total = window.length.sum()
        assert (window.length.cumsum() - window.length == window.offset).all() and total <= 1024
        padding += 0 if total & (total - 1) == 0 else 1024 - total
    assert padding < 0.01 * packed.length.sum()
    steps = packed.drop_duplicates("sequence_id").groupby("step_group").sequence_length.sum()
    assert steps.max() < 1.2 * steps.min()


def test_packing_takes_endless_white_space(spark):
    model = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    blank = " " * 2_000_000
    texts = [blank, f"a {blank}b\n{blank}", f"x{blank}<|endoftext|>{blank[:200_000]}\n12", "\n\t" * 600_000 + "\u3000é"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    pieces = packing.pack_documents(docs, tokenizer("byte_bpe_50k.tiktoken")).toPandas()
    for doc, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == doc].sort_values("start").ids), "<u4")
        assert ids.tolist() == [*model.encode(text, add_special_tokens=False).ids, 0]


def test_targets_stop_at_twice_a_source(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 50), ("é", 0)], "source string, source_size long")
    target = {row["source"]: row["target"] for row in mixing.source_targets(sources).collect()}
    assert sum(target.values()) == pytest.approx(1.5 * 1160)
    assert target["a"] == 20 and target["c"] == 200 and target["é"] == 0 and target[None] == 100
    assert target["b"] == pytest.approx(1740 - 320)


def test_mix_comes_near_its_targets_and_repeats(spark, small_dir, odd_docs):
    mix = jobs.mixed_documents(spark, small_dir).toPandas()
    again = jobs.mixed_documents(spark, small_dir).toPandas()
    assert (mix.sort_values("doc_id").taken.values == again.sort_values("doc_id").taken.values).all()
    assert (mix.taken <= 2 * mix["size"]).all()
    for _, own in mix.groupby("source"):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max()
    odd = odd_docs.withColumn("size", mixing.word_count("text"))
    assert mixing.mix_sources(odd, Scratch(spark)).count() == odd.count()
    assert mixing.mix_sources(odd.limit(0), Scratch(spark)).count() == 0


def test_language_is_right_on_held_out_documents(spark, small_dir, odd_docs):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = jobs.document_languages(spark, small_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 100
    rows = {row["text"]: row for row in language.identify_language(odd_docs, docs).collect()}
    assert all(rows[text]["lang_pred"] == "und" and rows[text]["rejected"] for text in ("", None, " ", "\t\t12 34"))
    nothing = language.identify_language(odd_docs, docs.limit(0)).select("lang_pred").distinct().collect()
    assert [row[0] for row in nothing] == ["und"]


def test_whole_texts_teach_their_language(spark):
    texts = ["abcdefghij " * (language.CHUNK_BYTES // 5), "xyz", "Ünïcode 日本語", "0" * 50]
    rows = [(i, text, "one") for i, text in enumerate(texts)] + [(9, "same id", "many")] * 50
    sample = language.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 5)
    assert [lang for lang, _, _ in sample] == ["many"] * 5 + ["one"] * 3
    expected = []
    for text in (texts[0], texts[2], texts[3]):
        grams = np.concatenate(language.subwords(np.frombuffer(text.encode(), np.uint8)))
        expected.append(sorted(zip(*[x.tolist() for x in np.unique(grams, return_counts=True)], strict=True)))
    found = [sorted(zip(buckets.tolist(), counts.tolist(), strict=True)) for lang, buckets, counts in sample if lang == "one"]
    assert sorted(found) == sorted(expected)


def test_unlabelled_documents_with_letters_stay(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [text for text in [*ODD, "a b", ""] if text and any(c.isalpha() for c in text)]
    assert sorted(row["text"] for row in kept.collect()) == sorted(expected)


def test_language_model_is_fitted_outside_the_driver(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = language.fit_language_model(language.labelled_sample(docs))

    def collected(*_):
        raise AssertionError("the sample came to the driver")

    monkeypatch.setattr(type(docs), "toArrow", collected)
    model = language.learned_language_model(docs)
    assert (model.languages, model.scale, model.accepted) == (expected.languages, expected.scale, expected.accepted)
    assert np.array_equal(model.table, expected.table) and np.array_equal(model.bias, expected.bias)


def test_quality_is_right_on_held_out_documents(spark, small_dir, odd_docs):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    found = jobs.document_quality(spark, small_dir).where("held_out").join(labels, "doc_id")
    assert found.where("predicted = quality").count() >= 0.95 * found.count() > 20
    assert all(0 <= row["score"] <= 1 for row in quality.score_quality(odd_docs, labels).collect())
    few = spark.createDataFrame([(1, "Good text."), (2, "BAD!!! bad")] * 30, "doc_id long, text string")
    marks = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert {(r["doc_id"], r["predicted"]) for r in quality.score_quality(few, marks).collect()} == {(1, 1), (2, 0)}
    assert quality.score_quality(odd_docs, labels.limit(0)).where("score between 0 and 1").count() == len(ODD) + 2


def test_quality_learns_from_every_labelled_document(spark):
    """Made-up texts: only one in a hundred bad ones shows that a question mark is bad, too."""
    n = 12_000
    text = F.when(F.col("id") % 2 == 0, "Good text.").when(F.col("id") % 200 == 1, "Good text?").otherwise("Bad text!")
    docs = spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"))
    marks = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    learned = quality.labelled_features(docs, marks)
    places = {row["quality"]: row for row in learned.groupBy("quality").agg(
        F.count_distinct("place").alias("n"), F.min("place").alias("low"), F.max("place").alias("high")).collect()}
    assert all((places[kind]["n"], places[kind]["low"], places[kind]["high"]) == (n // 2, 0, n // 2 - 1) for kind in (0, 1))
    found = {(r["text"], r["predicted"]) for r in quality.score_quality(docs, marks).select("text", "predicted").distinct().collect()}
    assert found == {("Good text.", 1), ("Good text?", 0), ("Bad text!", 0)}


def test_quality_fit_reads_stored_pairs(spark, monkeypatch):
    """Tasks of the fit must not hold the join of the pairs: its sort buffers add up in each of them."""
    plans, fit = [], quality.LogisticRegression.fit

    def watched(self, pairs):
        plans.append(pairs._jdf.queryExecution().optimizedPlan().toString())
        return fit(self, pairs)

    monkeypatch.setattr(quality.LogisticRegression, "fit", watched)
    docs = spark.createDataFrame([(1, "Good text."), (2, "BAD!!! bad"), (3, "A text.")], "doc_id long, text string")
    marks = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, quality int")
    assert quality.score_quality(docs, marks).where("predicted = 1").count() == 2
    assert len(plans) == 1 and "Join" not in plans[0]


def test_held_out_is_a_fifth_by_checksum(spark):
    rows = spark.range(50).select("id", jobs.held_out("id").alias("out")).collect()
    assert all(row["out"] == (zlib.crc32(str(row["id"]).encode()) % 5 == 0) for row in rows)
