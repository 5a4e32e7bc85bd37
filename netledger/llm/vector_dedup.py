"""Near-duplicate embeddings through binary codes.

Iterative quantisation learns a rotation of the main directions such that the signs of the
rotated vectors make codes that keep their angles. Rows whose codes agree in one of several
substrings meet in a table for that substring; there, original vectors are compared.
A pair is counted in the first table that brings it together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.llm.components import connected_components
from netledger.llm.vectors import matrix, unit_rows, usable_vectors
from netledger.session import Scratch

SAMPLE = 8192
THRESHOLD = 0.95
MISSED = 1e-3
BLOCK_ROWS = 2048


def learn_rotation(x: np.ndarray, seed: int, rounds: int = 40) -> np.ndarray:
    """A rotation; the signs of rotated vectors are their code, one bit per dimension.

    The sample is centred and turned to its main directions by a random start; then codes and
    rotation are fitted to each other in turn (the orthogonal Procrustes problem). Only the
    fit is centred: seen from the centre of a tight group, its members lie far apart.
    """
    centre = x.mean(0)
    directions = np.linalg.eigh(np.cov((x - centre).T).reshape(x.shape[1], -1))[1]
    v = (x - centre) @ directions
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1], x.shape[1])))[0]
    for _ in range(rounds):
        # The small term keeps the random start in directions in which the sample does not vary.
        left, _, right = np.linalg.svd(np.where(v @ turn >= 0, 1.0, -1.0).T @ v + 1e-6 * turn.T)
        turn = (left @ right).T
    return directions @ turn


def substring_plan(rows: int, bits: int, threshold: float, missed: float = MISSED) -> tuple[int, int]:
    """Bits per substring, and how many substrings leave at most ``missed`` of the pairs that
    just reach the threshold unfound.

    Substrings grow with the logarithm of the rows, so that a table's entries stay short. A
    bit differs with probability angle / pi.
    """
    length = max(1, min(bits, max(6, round(math.log2(max(rows, 2))) - 6), 20))
    same = (1 - math.acos(threshold) / math.pi) ** length
    return length, max(1, math.ceil(math.log(missed) / math.log(1 - same)))


def compared_share(codes: np.ndarray) -> float:
    """Pairs that meet in the tables, one column of ``codes`` each, as a multiple of all pairs."""
    return sum(float(((np.unique(table, return_counts=True)[1] / len(codes)) ** 2).sum()) for table in codes.T)


def star_links(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``count`` rows reaches over the links left-right."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicate_vectors(table: DataFrame, scratch: Scratch, threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``, for every row of ``table``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id reachable by links, itself included) and ``kept`` (whether it is that one).
    Unusable vectors link with nothing but are returned; null ids are returned once with null
    component. Equal vectors are compared once and carry the number of their copies. Tasks
    return counts and a spanning tree of their links, never the links themselves. A table entry
    of many rows is split into blocks that are compared pairwise.
    """
    vectors = scratch.write("dedup-vectors", usable_vectors(table))
    groups = scratch.write("dedup-groups", vectors.groupBy("embedding")
                           .agg(F.min("vec_id").alias("group_id"), F.count("*").alias("copies")))
    rows = groups.count()
    sample = groups.orderBy(F.xxhash64("group_id"), "group_id").limit(SAMPLE).select("embedding").toArrow()
    members = vectors.join(groups, "embedding").select("vec_id", "group_id", "copies")
    if rows > 1:
        compared = scratch.write("dedup-compared", _compare(groups, sample.column(0), rows, scratch, threshold))
        counts = compared.groupBy("group_id").agg(F.sum("links").alias("links"))
        trees = compared.where("tree_id <> group_id").select(F.col("group_id").alias("a"), F.col("tree_id").alias("b"))
        components = connected_components(trees, scratch, "dedup-components")
        members = (members.join(counts, "group_id", "left")
                   .join(components.withColumnRenamed("node", "group_id"), "group_id", "left"))
    else:
        members = members.withColumns({"links": F.lit(0), "component": F.col("group_id")})
    linked = members.select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
                            F.coalesce("component", "group_id").alias("component_id"))
    return (table.select("vec_id").distinct().join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _compare(groups: DataFrame, sample: pa.Array, rows: int, scratch: Scratch, threshold: float) -> DataFrame:
    """Rows (group_id, links, tree_id): links found in a table entry, and a spanning tree."""
    known = unit_rows(matrix(sample))
    bits = known.shape[1]
    length, tables = substring_plan(rows, bits, threshold)
    each = bits // length
    turns = [learn_rotation(known, seed) for seed in range(math.ceil(tables / each))]

    def codes_of(x: np.ndarray) -> np.ndarray:
        found = []
        for turn in turns:
            code = (x @ turn >= 0).astype(np.int64)
            found += [code[:, i * length:(i + 1) * length] @ (1 << np.arange(length)) for i in range(each)]
        return np.column_stack(found[:tables]).astype(np.int32)

    # If most vectors are alike, it is less work to compare all pairs once, in a single entry.
    together = compared_share(codes_of(known)) >= 1

    @F.arrow_udf("array<int>")
    def substrings(column: pa.Array) -> pa.Array:
        codes = np.zeros((len(column), 1), np.int32) if together else codes_of(unit_rows(matrix(column)))
        return pa.array(codes.tolist(), pa.list_(pa.int32()))

    coded = scratch.write("dedup-coded", groups.withColumn("codes", substrings("embedding")))
    entries = coded.select("group_id", F.posexplode("codes").alias("table", "code"))
    sizes = (entries.groupBy("table", "code").agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")).drop("n"))
    meet = (coded.select("group_id", "embedding", "copies", "codes", F.posexplode("codes").alias("table", "code"))
            .join(sizes, ["table", "code"])
            .withColumn("own", F.pmod(F.xxhash64("group_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .drop("blocks", "other"))

    def compare(key: tuple, group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = pa.Table.from_batches(list(group)).sort_by("group_id")
        number, low, high = key[0].as_py(), key[2].as_py(), key[3].as_py()
        ids, copies = batch.column("group_id").to_numpy(), batch.column("copies").to_numpy()
        x, codes = unit_rows(matrix(batch.column("embedding"))), matrix(batch.column("codes"))
        own = batch.column("own").to_numpy()
        links, left, right = np.zeros(len(ids), np.int64), [], []
        for start in range(0, len(ids), 512):
            a, b = np.nonzero(x[start:start + 512] @ x[start:].T >= threshold)
            a, b = a + start, b + start
            # In a pair of blocks only rows of different blocks meet; each pair meets once.
            fresh = (a < b) & ((low == high) | (own[a] != own[b]))
            a, b = a[fresh], b[fresh]
            fresh = ~(codes[a, :number] == codes[b, :number]).any(axis=1)
            np.add.at(links, a[fresh], copies[b[fresh]])
            np.add.at(links, b[fresh], copies[a[fresh]])
            left.append(a[fresh])
            right.append(b[fresh])
        tree = star_links(len(ids), np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[tree[linked]])],
                                         ["group_id", "links", "tree_id"])

    return meet.groupBy("table", "code", "low", "high").applyInArrow(compare, "group_id long, links long, tree_id long")
