"""Quality scores learned from preference pairs.

A Bradley-Terry model gives every document a strength, linear in features of its whole text,
such that the better document of a pair is likely the stronger one. It is fitted by logistic
loss on feature differences between good and bad documents, all labelled ones taking part. A document is called good when
its strength exceeds the quantile of strengths that matches the share of bad documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.llm.utf8 import CHUNK_BYTES, text_bytes, word_hashes
from netledger.session import materialize

#: The least number of pairs to learn from, however few the documents.
PAIRS = 40_000
CUT = 0.3
#: Groups of bytes whose shares are features: each ASCII sign alone, digits, capitals, small
#: letters, bytes of other characters, blanks, line ends, control characters.
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
N_GROUPS = len(SIGNS) + 7


def byte_groups() -> np.ndarray:
    """The group of each of the 256 byte values."""
    groups = np.full(256, N_GROUPS - 1)
    for place, members in enumerate((*SIGNS, "0123456789", ascii_uppercase, ascii_lowercase, "\t ", "\r\n")):
        groups[list(members.encode())] = place
    groups[128:] = N_GROUPS - 2
    return groups


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features per text: shares of byte groups, length, word length, repetition."""
    data, bounds = text_bytes(column)
    n = len(column)
    rows = np.repeat(np.arange(n), np.diff(bounds))
    counts, groups = np.zeros(n * N_GROUPS), byte_groups()
    for low in range(0, len(data), CHUNK_BYTES):
        part = slice(low, low + CHUNK_BYTES)
        first = rows[low] * N_GROUPS
        found = np.bincount(rows[part] * N_GROUPS - first + groups[data[part]])
        counts[first:first + len(found)] += found
    sizes = np.maximum(np.diff(bounds), 1)
    words, starts = word_hashes(data, bounds)
    n_words = np.maximum(np.diff(starts), 1)
    shares = []
    for low, high in zip(starts[:-1], starts[1:], strict=True):
        _, times = np.unique(words[low:high], return_counts=True)
        shares.append((len(times) / max(high - low, 1), times.max(initial=0) / max(high - low, 1),
                       (words[low + 1:high] == words[low:high - 1][:max(high - low - 1, 0)]).mean()
                       if high - low > 1 else 0.0))
    return np.column_stack([np.sqrt(counts.reshape(n, N_GROUPS) / sizes[:, None]),
                            np.log1p(sizes) / 10, np.log1p(n_words) / 10, np.log1p(sizes / n_words),
                            np.array(shares).reshape(n, 3), np.ones(n)])


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the strength at which a document is as likely good as bad."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float


def labelled_features(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Features of every labelled text with its ``quality`` and its ``place`` among that kind, from 0.

    There is one row per id and label, however often the id repeats in ``docs``. Rows lie in the
    order of a hash of their ids, so places follow no order of the corpus. They come from a row's
    number in its partition and the partitions' counts.
    """

    @F.arrow_udf("array<float>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array(list(text_features(column).astype(np.float32)), pa.list_(pa.float32()))

    rows = materialize(docs.select("doc_id", features("text").alias("features")).join(known.distinct(), "doc_id")
                       .groupBy("doc_id", "quality").agg(F.min("features").alias("features"))
                       .orderBy("quality", F.xxhash64("doc_id"), "doc_id")
                       .select("quality", "features", F.monotonically_increasing_id().alias("row"))
                       .withColumn("part", F.shiftright("row", 33)))
    before = Window.partitionBy("quality").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("quality", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select("quality", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    return rows.join(F.broadcast(parts), ["quality", "part"]).select(
        "quality", "features", (F.col("row") - F.col("first") + F.col("earlier")).alias("place"))


def fit_quality_model(labelled: DataFrame) -> QualityModel:
    """Fit the pairwise model to all rows of ``labelled_features``.

    Every document of the more frequent kind meets one of the other kind, and all of those have
    their turn; few documents meet several times, for ``PAIRS`` pairs in all. With only one kind of
    label every document scores as that kind.
    """
    sizes = {row["quality"]: row["n"] for row in labelled.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    width = N_GROUPS + 7
    if len(sizes) < 2:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 5.0 if 0 in sizes else -5.0)
    found = labelled.select(Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("s")).first()["s"]
    centre, spread = found["mean"].toArray(), found["std"].toArray() + 1e-3

    def scaled(column: pa.Array) -> np.ndarray:
        return np.clip((column.flatten().to_numpy().reshape(len(column), width) - centre) / spread, -8, 8)

    @F.arrow_udf("array<double>")
    def gap(these: pa.Array, those: pa.Array) -> pa.Array:
        return pa.array(list(np.clip(scaled(these) - scaled(those), -8, 8)), pa.list_(pa.float64()))

    rare, frequent = sorted((0, 1), key=sizes.__getitem__)
    meetings = -(-PAIRS // sizes[frequent])
    others = labelled.where(F.col("quality") == rare).select(F.col("place").alias("other"), F.col("features").alias("those"))
    pairs = (labelled.where(F.col("quality") == frequent)
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(meetings - 1))))
             .withColumn("other", (F.col("place") + F.col("turn")) % sizes[rare]).join(others, "other"))
    # Half of the pairs are turned round, as a classifier needs both outcomes.
    turned = (F.col("place") + F.col("turn")) % 2 == 1
    these, those = F.col("features"), F.col("those")
    gaps = pairs.select(
        F.when(turned, float(rare)).otherwise(float(frequent)).alias("label"),
        array_to_vector(gap(F.when(turned, those).otherwise(these), F.when(turned, these).otherwise(those))).alias("features"))
    # Every step of the fit reads all pairs. Stored ones are read in few tasks; merging the tasks of
    # the join instead would hold the sort buffers of all its partitions in one.
    gaps = materialize(gaps)
    fit = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3, maxIter=30, tol=1e-4).fit(gaps)
    weights = fit.coefficients.toArray()

    @F.arrow_udf("double")
    def strength(column: pa.Array) -> pa.Array:
        return pa.array(scaled(column) @ weights)

    # Halfway between the strongest of as many documents as are bad, and the next one.
    strengths = labelled.select(strength("features").alias("strength"))
    share = (sizes[0] - 0.5) / sum(sizes.values())
    low = strengths.agg(F.percentile_approx("strength", share, 100_000)).first()[0]
    high = strengths.where(F.col("strength") > low).agg(F.min("strength")).first()[0]
    return QualityModel(centre, spread, weights, low if high is None else (low + high) / 2)


def quality_scorer(model: QualityModel) -> Callable[[Column], Column]:
    """A function from a text column to a score in (0, 1); the threshold scores ``CUT``."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            x = np.clip((text_features(column) - model.centre) / model.spread, -8, 8)
            strength = x @ model.weights - model.threshold + np.log(CUT / (1 - CUT))
            yield pa.array(1 / (1 + np.exp(-np.clip(strength, -30, 30))))

    return score


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.3) to ``docs``.

    ``labelled`` has doc_id and quality (1 good, 0 bad). All labelled documents train the model
    and set the quantile. Null texts score as empty ones.
    """
    known = labelled.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    model = fit_quality_model(labelled_features(docs, known))
    return (docs.withColumn("score", quality_scorer(model)("text"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))
