"""Near-duplicate documents by Jaccard similarity of their word n-grams.

The n-grams of all documents have one global order, that of their hashes, which is cut into
fragments. Similar documents mostly agree on the first n-gram they hold in a fragment, so
documents that agree on several neighbouring fragments are brought together. For them the
n-grams they share are counted fragment by fragment and the partial overlaps are summed per
pair. Tasks return a spanning tree of the links they find instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.components import connected_components
from netledger.llm.utf8 import byte_batches, mix64, text_bytes, word_hashes
from netledger.llm.vector_dedup import star_links
from netledger.session import Scratch

WORDS = 5
SIMILAR = (4, 5)  # shared / united n-grams of linked documents, as an exact fraction
BANDS, BAND_FRAGMENTS = 48, 5
BLOCK_SHINGLES = 1 << 20
SHARED_COLUMNS = 4096
FACTORS = mix64(np.arange(100, 100 + BAND_FRAGMENTS)) | np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; a shorter text is one n-gram."""
    hashes, starts = word_hashes(data, bounds)
    factors = mix64(np.arange(1, words + 1)) | np.uint64(1)
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for place in range(words):
        rolled += hashes[place:place + len(rolled)] * factors[place]
    rolled = mix64(rolled)
    for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if high - low >= words:
            found = np.sort(rolled[low:high - words + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        elif high > low:
            yield mix64((hashes[low:high] * factors[:high - low]).sum(keepdims=True) + np.uint64(high - low))
        else:
            yield hashes[:0]


def fragment_keys(found: np.ndarray) -> np.ndarray:
    """Keys of a set of n-gram hashes that a similar set is all but sure to share.

    An order of all n-grams is cut into fragments; a key joins the first n-grams a set holds
    in ``BAND_FRAGMENTS`` neighbouring fragments. Two sets of Jaccard similarity s agree on a
    fragment with probability s, so at 0.8 they share none of ``BANDS`` keys with probability
    (1 - 0.8 ** 5) ** 48, or 5 in a billion. Fragments must hold several n-grams each, or one
    frequent n-gram would make a key of its own: small sets therefore use few fragments of
    several orders. Sets that may be similar share a size class, which is part of the key.
    """
    keys = []
    for size in sorted({len(found).bit_length(), (len(found) * SIMILAR[1] // SIMILAR[0]).bit_length()}):
        bands = next((p for p in (BANDS, 16, 8, 4, 2) if p * 8 * BAND_FRAGMENTS <= 1 << (size - 1)), 1)
        orders, fragments = BANDS // bands, bands * BAND_FRAGMENTS
        ranks = np.sort(mix64(found ^ mix64(np.arange(orders) + 1000 * size)[:, None]), axis=1)
        fragment = ((ranks >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
        place = (fragment + np.arange(orders)[:, None] * fragments).ravel()
        first = np.zeros(orders * fragments, np.uint64)
        first[place[::-1]] = ranks.ravel()[::-1]  # the last one written is a fragment's first
        groups = first.reshape(BANDS, BAND_FRAGMENTS)
        held = np.flatnonzero(groups.any(axis=1))
        keys.append(mix64((groups[held] * FACTORS).sum(axis=1) + (held + 1000 * size).astype(np.uint64)))
    return np.concatenate(keys).view(np.int64)


def describe_sets(text: str = "text") -> Column:
    """Per text: ``n`` n-grams, a 128-bit ``digest`` of the set, and its ``fragment_keys``."""

    @F.arrow_udf("n long, digest struct<a: long, b: long>, keys array<long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            sizes, digests, keys = [], [], []
            data, bounds = text_bytes(column)
            for low, high in byte_batches(np.diff(bounds), 4 << 20):
                part = bounds[low:high + 1]
                for found in shingle_sets(data[part[0]:part[-1]], part - part[0]):
                    sizes.append(len(found))
                    digests.append((found.sum(), mix64(found ^ np.uint64(0x5851F42D4C957F2D)).sum()))
                    keys.append(fragment_keys(found) if len(found) else np.zeros(0, np.int64))
            a, b = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64).T
            offsets = np.r_[0, np.cumsum([len(k) for k in keys])].astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
                ["n", "digest", "keys"])

    return describe(text)


def linked_pairs(sets: list[np.ndarray], similar: tuple[int, int] = SIMILAR) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets that are similar enough, by partial overlaps.

    Each fragment of the global order holds the shared n-grams of one matrix product. A pair's
    partial overlaps are summed; those that share nothing never count.
    """
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    fresh = np.r_[True, grams[1:] != grams[:-1]]
    column = np.cumsum(fresh) - 1
    shared = (np.bincount(column) > 1)[column]
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, min(SHARED_COLUMNS, (32 << 20) // max(len(sets), 1)))
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + width, width)) if len(column) else [0]
    for number, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        held, place = np.unique(rows[low:high], return_inverse=True)
        fragment = np.zeros((len(held), width), np.float32)
        fragment[place, column[low:high] - number * width] = 1
        overlap[np.ix_(held, held)] += fragment @ fragment.T
    sizes = np.array([len(s) for s in sets])
    left, right = np.nonzero(np.triu(overlap, 1))
    both = overlap[left, right].astype(np.int64)
    linked = similar[1] * both >= similar[0] * (sizes[left] + sizes[right] - both)
    return left[linked], right[linked]


def link_documents(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents link when they share at least 80 % of their united sets of word 5-grams
    (A-Z as a-z; fewer than five words count as one n-gram; no words: linked with nothing).
    The component is the smallest doc_id reachable by links, itself included. Equal sets are
    compared once. Rows with a null doc_id get a null component.
    """
    described = scratch.write("sets", docs.select("doc_id", describe_sets().alias("s"))
                              .select("doc_id", "s.n", "s.digest", "s.keys"))
    classes = scratch.write("classes", described.where("n > 0 and doc_id is not null").groupBy("digest", "n")
                            .agg(F.min("doc_id").alias("class_id"), F.any_value("keys").alias("keys")))
    # Documents that share a key, however indirectly, form a cluster; links never leave it.
    keys = classes.select(F.explode("keys").alias("key"), "class_id")
    shared = keys.groupBy("key").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last"))
    met = (keys.join(shared.where("first < last"), "key").where("class_id <> first")
           .select(F.col("class_id").alias("a"), F.col("first").alias("b")).distinct())
    clusters = connected_components(met, scratch, "clusters")
    trees = scratch.write("trees", _compare(docs, classes, clusters, scratch))
    joined = connected_components(trees, scratch, "linked").withColumnRenamed("node", "class_id")
    components = (classes.select("digest", "n", "class_id").join(joined, "class_id", "left")
                  .select("digest", "n", F.coalesce("component", "class_id").alias("component")))
    return (described.select("doc_id", "digest", "n").join(components, ["digest", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def _compare(docs: DataFrame, classes: DataFrame, clusters: DataFrame, scratch: Scratch) -> DataFrame:
    """A spanning tree (columns a, b) of the links inside every cluster.

    A cluster with many n-grams is split into blocks that are compared pairwise, so a task
    holds two blocks at most.
    """
    members = clusters.join(classes.select(F.col("class_id").alias("node"), "n"), "node")
    blocks = (members.groupBy("component").agg(F.sum("n").alias("n"), F.count("*").alias("rows"))
              .select("component", F.greatest(F.ceil(F.col("n") / BLOCK_SHINGLES), F.ceil(F.col("rows") / 2048))
                      .cast("int").alias("blocks")))
    placed = (members.join(blocks, "component")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .select(F.col("node").alias("doc_id"), "component", "blocks", "own"))
    # Any text of the class will do: its doc_id may come with other texts, of other sets.
    texts = (docs.select("doc_id", "text").join(placed, "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
             .select("component", "low", "high", "own", "doc_id", "text"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        ids, own = table.column("doc_id").to_numpy(), table.column("own").to_numpy()
        column = table.column("text")
        sets = list(shingle_sets(*text_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)))
        left, right = linked_pairs(sets)
        tree = star_links(len(ids), left, right)
        linked = np.flatnonzero(tree != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[tree[linked]]})

    return texts.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
