"""Approximate nearest neighbours through learned partitions.

A neighbour graph over a bounded sample is cut into parts of equal size that sever few
links. A small softmax classifier learns to tell a vector's part. Every row is stored in its
most probable part; a query visits the several parts that are most probable for it, where
original vectors are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netledger.llm.vectors import matrix, unit_rows, usable_vectors
from netledger.session import Scratch

SAMPLE = 8192
PART_ROWS = 400
MOST_PARTS = 512
BLOCK_ROWS = 4096
NEIGHBOURS = 10
RECALL = 0.97


def neighbour_graph(x: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
    """The k nearest other rows of every row, by cosine, in blocks."""
    k = min(k, len(x) - 1)
    found = np.empty((len(x), k), np.int64)
    for low in range(0, len(x), 1024):
        near = x[low:low + 1024] @ x.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -np.inf
        found[low:low + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else 0
    return found


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the graph into parts of nearly equal size.

    Halving along main directions gives the first cut. Then rows move, greatest gain first,
    to the part that holds most of their neighbours, as long as it has room.
    """
    order, part = [np.arange(len(x))], np.zeros(len(x), np.int64)
    while len(order) < parts:
        rows = order.pop(int(np.argmax([len(rows) for rows in order])))
        centred = x[rows] - x[rows].mean(0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        rows = rows[np.argsort(centred @ direction, kind="stable")]
        order += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    for number, rows in enumerate(order):
        part[rows] = number
    room = math.ceil(len(x) / parts * 1.1)
    source = np.repeat(np.arange(len(x)), graph.shape[1])
    both = (np.r_[source, graph.ravel()], np.r_[graph.ravel(), source])
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), np.int32)
        np.add.at(votes, (both[0], part[both[1]]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if not moved:
            break
    return part


@dataclass(frozen=True)
class Router:
    """The classifier, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def ranked(self, x: np.ndarray, n: int) -> np.ndarray:
        """The n most probable parts of each row, most probable first."""
        return np.argsort(-(x @ self.weights + self.bias), axis=1, kind="stable")[:, :n]


def fit_router(x: np.ndarray, rows: int, recall: float = RECALL, seed: int = 2) -> Router:
    """Fit on unit vectors ``x``, a sample of ``rows`` in all.

    Parts grow in number with the rows, so that each holds about ``PART_ROWS``, up to what the
    sample can tell apart. Queries visit as many parts as hold the share ``recall`` of the
    sample's true neighbours.
    """
    parts = max(1, min(rows // PART_ROWS, MOST_PARTS, len(x) // 16))
    width = x.shape[1] if len(x) else 0
    if parts == 1:
        return Router(np.zeros((width, 1)), np.zeros(1), 1)
    graph = neighbour_graph(x)
    part = balanced_parts(x, graph, parts)
    rng = np.random.default_rng(seed)
    # The mean vectors of the parts are the softmax's starting point.
    weights = np.zeros((width, parts))
    np.add.at(weights.T, part, x)
    weights *= 16 / np.maximum(np.linalg.norm(weights, axis=0), 1e-9)
    bias, speed = np.zeros(parts), np.zeros((width, parts))
    for epoch in range(12):
        for some in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            logits = x[some] @ weights + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
            odds[np.arange(len(some)), part[some]] -= 1
            speed = 0.9 * speed + x[some].T @ odds / len(some)
            weights -= 2.0 * (1 - epoch / 12) * speed
            bias -= 0.5 * odds.mean(0)
    router = Router(weights, bias, parts)
    stored = router.ranked(x, 1)[:, 0]
    tried = rng.permutation(len(x))[:1000]
    places = np.argsort(router.ranked(x[tried], parts), axis=1)
    needed = places[np.arange(len(tried))[:, None], stored[graph[tried][:, :5]]]
    return Router(weights, bias, min(parts, int(np.quantile(needed, recall)) + 2))


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores; ties go to smaller ids."""
    if len(scores) > 4 * k:
        keep = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def nearest_neighbours(queries: DataFrame, table: DataFrame, scratch: Scratch, k: int = 5) -> DataFrame:
    """The k rows of ``table`` with the largest cosine for each query, the query itself excepted.

    Both have ``vec_id`` and ``embedding``; unusable vectors take no part (see
    ``usable_vectors``). Returns query_id, rank (from 1), vec_id and score, ties in order of
    vec_id. Equal vectors are searched for once and at most k + 1 of them, those with the
    smallest ids, are stored, as no others could be returned. A part with many rows is split
    into blocks of about ``BLOCK_ROWS``, each visited by the part's queries.
    """
    table = scratch.write("vectors", usable_vectors(table))
    queries = usable_vectors(queries)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    stored = scratch.write("stored", table.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1))
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("asked_id"))
    asked = scratch.write("asked", asked)
    rows = stored.count()
    sample = stored.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    router = fit_router(unit_rows(matrix(sample.column(0))) if len(sample) else np.zeros((0, 0)), rows)

    def placed(visits: int):
        @F.arrow_udf("array<int>")
        def parts(vectors: pa.Array) -> pa.Array:
            found = router.ranked(unit_rows(matrix(vectors)), visits)
            return pa.array(found.astype(np.int32).tolist(), pa.list_(pa.int32()))
        return parts

    stored = scratch.write("placed", stored.select("vec_id", "embedding", placed(1)("embedding")[0].alias("part")))
    blocks = (stored.groupBy("part").agg(F.count("*").alias("n"))
              .select("part", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    candidates = (stored.join(F.broadcast(blocks), "part")  # a row for each of at most MOST_PARTS parts
                  .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
                  .select("part", "block", "vec_id", "embedding", F.lit(False).alias("query")))
    visits = (asked.select(F.explode(placed(router.visits)("embedding")).alias("part"), "asked_id", "embedding")
              .join(F.broadcast(blocks), "part")
              .select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                      F.col("asked_id").alias("vec_id"), "embedding", F.lit(True).alias("query")))

    def search(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(group))
        query = rows.column("query").to_numpy()
        ids, unit = rows.column("vec_id").to_numpy(), unit_rows(matrix(rows.column("embedding")))
        there, theirs = ids[~query], unit[~query]
        if not len(there):
            return
        for low in range(0, int(query.sum()), 256):
            asked, vectors = ids[query][low:low + 256], unit[query][low:low + 256]
            near = vectors @ theirs.T
            out = []
            for row, vector in enumerate(vectors):
                bound = np.partition(near[row], -min(k + 1, len(there)))[-min(k + 1, len(there))]
                close = np.flatnonzero(near[row] >= bound - 1e-9)
                # Summed row by row, so that equal vectors score equally.
                scores = (theirs[close] * vector).sum(axis=1)
                out += [(asked[row], there[close[i]], scores[i]) for i in _top(scores, there[close], k + 1)]
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.float64())], ["asked_id", "vec_id", "score"])

    found = (candidates.unionByName(visits).groupBy("part", "block")
             .applyInArrow(search, "asked_id long, vec_id long, score double"))
    nearest = Window.partitionBy("asked_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place")
    answers = (queries.select(F.col("vec_id").alias("query_id"), "embedding")
               .join(asked, "embedding").select("query_id", "asked_id").join(found, "asked_id")
               .where("query_id <> vec_id"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("score")))
