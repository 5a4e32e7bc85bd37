"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte 3- and 4-grams, and a linear
softmax turns it into language probabilities. The model is fitted by stochastic gradient
descent in numpy on a bounded number of labelled texts, of which tasks count the subwords; the
fit is a task, too. As the average and the softmax's input are both linear, prediction needs
only one score per language and bucket; it reads whole texts in chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.llm.utf8 import CHUNK_BYTES, text_bytes

BUCKETS = 1 << 15
DIMENSIONS = 8
SAMPLE_PER_LANGUAGE = 1000
LONGEST_STEP = 40.0
UNDETERMINED = "und"


def subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 3- and 4-grams that start at each byte but the last three.

    A-Z count as a-z; digits, punctuation and white space all count as a word border.
    """
    fold = np.full(256, 32, np.uint32)
    fold[65:91] = fold[97:123] = np.arange(97, 123)
    fold[128:] = np.arange(128, 256)
    b = fold[data]
    three = (b[:-3] << np.uint32(16)) ^ (b[1:-2] << np.uint32(8)) ^ b[2:-1]
    four = three * np.uint32(0x9E3779B1) + b[3:] * np.uint32(0x85EBCA6B)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return (three * np.uint32(0xC2B2AE35)) >> shift, (four * np.uint32(0x27D4EB2F)) >> shift


@dataclass(frozen=True)
class LanguageModel:
    """Scores per bucket and language, the score scale, and the least score accepted."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    scale: float
    accepted: float


def subword_counts(text: str = "text") -> Column:
    """How often each bucket occurs in a whole text; at most ``BUCKETS`` entries, however long it is."""

    @F.arrow_udf("buckets array<short>, counts array<int>")
    def count(column: pa.Array) -> pa.Array:
        data, bounds = text_bytes(column)
        found = []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            total = np.zeros(BUCKETS, np.int64)
            for low in range(first, last - 3, CHUNK_BYTES):
                for grams in subwords(data[low:min(low + CHUNK_BYTES, last - 3) + 3]):
                    total += np.bincount(grams, minlength=BUCKETS)
            held = np.flatnonzero(total)
            found.append({"buckets": held.astype(np.int16), "counts": total[held].astype(np.int32)})
        return pa.array(found, pa.struct([("buckets", pa.list_(pa.int16())), ("counts", pa.list_(pa.int32()))]))

    return count(text)


Sample = list[tuple[str, np.ndarray, np.ndarray]]


def sampled_subwords(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Language, place, subword buckets and their counts of at most ``per_language`` texts of each
    language, chosen by hash of doc_id.

    Each language's number of documents tells which hashes may be among its first ones, so that about twice
    the sample is ranked, however many rows and tasks there are.
    """
    spread = F.xxhash64("doc_id", F.lit(3))
    share = F.pmod(spread, F.lit(1 << 40)) / F.lit(1 << 40)
    first = Window.partitionBy("lang").orderBy("share", "doc_id", "text_hash")
    usable = docs.where("lang is not null and length(text) > 3")
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("ids"))  # the model has a column for each, too
    near = usable.join(F.broadcast(sizes), "lang").where(share * F.col("ids") <= 2 * per_language + 100)
    return (near.select("lang", "doc_id", share.alias("share"), F.xxhash64("text").alias("text_hash"), subword_counts().alias("s"))
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)
            .select("lang", "place", "s.*"))


def sample_of(rows: pa.Table) -> Sample:
    """The rows of ``sampled_subwords`` in order of language and place."""
    # Sorted by reference: the arrays stay where they arrived.
    order = sorted(range(len(rows)), key=list(zip(rows["lang"].to_pylist(), rows["place"].to_pylist(), strict=True)).__getitem__)
    return [(rows["lang"][i].as_py(), rows["buckets"][i].values.to_numpy(), rows["counts"][i].values.to_numpy()) for i in order]


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Sample:
    """The sample that a model of ``docs`` learns from."""
    return sample_of(sampled_subwords(docs, per_language).toArrow())


def fit_language_model(sample: Sample, epochs: int = 4, rate: float = 3.0,
                       seed: int = 5) -> LanguageModel:
    """Fit embeddings and softmax by SGD; a tenth of the sample calibrates the scores.

    The scale is the one that makes the held-back tenth most likely. Texts whose score lies
    under that of 99.9 % of the correctly labelled ones there are to be rejected.
    """
    languages = sorted({lang for lang, _, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    grams = [buckets for _, buckets, _ in sample]
    shares = [(counts / max(counts.sum(), 1)).astype(np.float32) for _, _, counts in sample]
    # Steps grow with the root of a text's length, up to that of a page.
    reach = np.minimum(np.sqrt([counts.sum() for _, _, counts in sample]), LONGEST_STEP)
    labels = np.array([languages.index(lang) for lang, _, _ in sample])
    usable = np.flatnonzero([len(g) > 0 for g in grams])
    order = rng.permutation(usable)
    held, train = order[:len(order) // 10], order[len(order) // 10:]
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    bias = np.zeros(len(languages))

    def averages(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ids, weight = np.concatenate([grams[row] for row in rows]), np.concatenate([shares[row] for row in rows])[:, None]
        sizes = np.array([len(grams[row]) for row in rows])
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        return ids, weight, sizes, np.add.reduceat(embed[ids] * weight, starts)

    def softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    for epoch in range(epochs):
        rng.shuffle(train)
        step = rate * (1 - epoch / epochs)
        for low in range(0, len(train), 32):
            rows = train[low:low + 32]
            ids, weight, sizes, mean = averages(rows)
            error = softmax(mean @ weights + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            pull = error @ weights.T
            weights -= step * mean.T @ error
            bias -= step * error.sum(0)
            np.add.at(embed, ids, -step * weight * np.repeat(pull * reach[rows, None], sizes, axis=0))
    scale, accepted = 1.0, 0.0
    if len(held):
        logits = averages(held)[3] @ weights + bias
        true = (np.arange(len(held)), labels[held])
        scale = float(min((0.25, 0.5, 1.0, 2.0, 4.0),
                          key=lambda s: -np.log(softmax(s * logits)[true] + 1e-12).sum()))
        scores = softmax(scale * logits)
        right = scores.argmax(1) == labels[held]
        if right.any():
            accepted = float(min(0.5, np.quantile(scores.max(1)[right], 0.001)))
    return LanguageModel(languages, (embed @ weights).astype(np.float32), bias.astype(np.float32), scale, accepted)


def learned_language_model(docs: DataFrame) -> LanguageModel:
    """The model of the labelled texts in ``docs``. A task fits it to the sample, whose size is
    bounded; only the model itself comes to the driver."""

    def fit(rows: pa.Table) -> pa.Table:
        model = fit_language_model(sample_of(rows))
        return pa.table({"languages": pa.array([model.languages], pa.list_(pa.string())), "table": [model.table.tobytes()],
                         "bias": [model.bias.tobytes()], "scale": [model.scale], "accepted": [model.accepted]})

    found = sampled_subwords(docs).groupBy().applyInArrow(
        fit, "languages array<string>, table binary, bias binary, scale double, accepted double").first()
    if found is None:
        return fit_language_model([])
    return LanguageModel(found["languages"], np.frombuffer(found["table"], np.float32).reshape(BUCKETS, -1),
                         np.frombuffer(found["bias"], np.float32), found["scale"], found["accepted"])


def language_predictor(model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``lang`` and ``score``."""

    def sums(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Summed scores of each row's subwords, and how many there are as last column."""
        total = np.zeros((len(bounds) - 1, len(model.languages) + 1))
        for low in range(0, max(len(data) - 3, 0), CHUNK_BYTES):
            high = min(low + CHUNK_BYTES, len(data) - 3)
            grams = subwords(data[low:high + 3])
            inside = np.clip(bounds, low, high)
            ends = np.clip(bounds[1:] - 3, low, high)
            rows = np.flatnonzero(ends > inside[:-1])
            if len(rows):
                cuts = np.column_stack([inside[rows], ends[rows]]).ravel() - low
                for column in range(len(model.languages)):
                    table = model.table[:, column]
                    scores = np.r_[0.0, np.cumsum(table[grams[0]] + table[grams[1]], dtype=np.float64)]
                    total[rows, column] += scores[cuts[1::2]] - scores[cuts[::2]]
                total[rows, -1] += 2 * (cuts[1::2] - cuts[::2])
        return total

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(model.languages, pa.string())
        for column in batches:
            total = sums(*text_bytes(column))
            if not model.languages:
                yield pa.StructArray.from_arrays(
                    [pa.nulls(len(column), pa.string()), pa.array(np.zeros(len(column)))], ["lang", "score"])
                continue
            logits = model.scale * (total[:, :-1] / np.maximum(total[:, -1:], 1) + model.bias)
            odds = np.exp(logits - logits.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
            yield pa.StructArray.from_arrays([names.take(pa.array(odds.argmax(1))), pa.array(odds.max(1))],
                                             ["lang", "score"])

    return predict


def identify_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row of ``docs``.

    ``training`` has doc_id, text and lang; rows with a null lang or text teach nothing. A
    text without letters (or null) is ``und`` with score 0, as is every text if nothing was
    learned. ``rejected`` marks these and texts that score below the calibrated bound. Texts
    of fewer than four bytes get the most common pattern of the softmax's bias.
    """
    return apply_language_model(docs, learned_language_model(training))


def has_letters(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def apply_language_model(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The columns that ``identify_language`` adds, by a model fitted before."""
    found = language_predictor(model)("text")
    known = has_letters() & F.col("_found.lang").isNotNull()
    return (docs.withColumn("_found", found)
            .withColumn("lang_pred", F.when(known, F.col("_found.lang")).otherwise(UNDETERMINED))
            .withColumn("score", F.when(known, F.col("_found.score")).otherwise(F.lit(0.0)))
            .withColumn("rejected", ~known | (F.col("score") < model.accepted))
            .drop("_found"))
