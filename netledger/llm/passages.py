"""Removal of passages that an earlier document has too, by super-k-mers.

A window is ``WINDOW`` consecutive words. Its minimiser is the smallest hash among its word
triples, so equal windows have equal minimisers and neighbouring windows mostly share theirs.
Each stretch of windows with one minimiser travels as one packed string, a slice of the text,
to the minimiser's bucket. There the windows are sorted, which shows for each of them the
first document that has it. Stretches whose minimiser occurs only once stay where they are.

A passage may be in a great many documents. Every task therefore compares the texts it holds
first: a window that one of them has already settled travels no further. And if many
stretches share a minimiser, their windows travel one by one, to buckets of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.batches import whole_groups
from netledger.llm.utf8 import byte_batches, mix64, text_bytes, word_hashes, word_spans
from netledger.session import Scratch

WINDOW, TRIPLE = 13, 3
BLOCK_BYTES = 2 << 20
#: A bucket with more stretches is split into its windows.
LARGE_BUCKET = 20_000
FACTORS = mix64(np.arange(500, 500 + WINDOW)) | np.uint64(1)


def _rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    """The hash of each stretch of so many words."""
    total = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for place in range(words):
        total += hashes[place:place + len(total)] * FACTORS[place]
    return mix64(total)


def stretches(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and last window of every stretch of windows that share one."""
    least, width = _rolled(hashes, TRIPLE), 1
    while width < WINDOW - TRIPLE + 1:
        step = min(width, WINDOW - TRIPLE + 1 - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    ends = np.repeat(starts[1:], np.diff(starts))[:len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + WINDOW <= ends)
    least = least[windows]
    fresh = np.r_[True, (least[1:] != least[:-1]) | (np.diff(windows) > 1) | (ends[windows[1:]] != ends[windows[:-1]])]
    first = np.flatnonzero(fresh[:len(windows)])
    last = np.r_[first[1:], len(windows)][:len(first)] - 1
    return least[first].view(np.int64), windows[first], windows[last]


def shared_stretches(docs: DataFrame, large_bucket: int) -> DataFrame:
    """The stretches of each ``row`` whose minimiser occurs elsewhere too: their ``numbers`` in
    the text, as -1 - number if the minimiser has a large bucket. Most of a corpus is left out."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for low, high in byte_batches(np.diff(bounds), BLOCK_BYTES):
                part = bounds[low:high + 1] - bounds[low]
                hashes, starts = word_hashes(data[bounds[low]:bounds[high]], part, fold_case=False)
                bucket, first, _ = stretches(hashes, starts)
                row = np.searchsorted(starts, first, side="right") - 1
                number = np.arange(len(row)) - np.searchsorted(row, row)
                yield pa.RecordBatch.from_pydict({"bucket": bucket, "number": pa.array(number, pa.int32()),
                                                  "row": batch.column("row").take(pa.array(row + low))})

    found = docs.select("row", "text").mapInArrow(find, "bucket long, number int, row long")
    shared = found.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    number = F.when(F.col("n") > large_bucket, -1 - F.col("number")).otherwise(F.col("number"))
    return found.join(shared, "bucket").groupBy("row").agg(F.collect_set(number).alias("numbers"))


def _settled(window: np.ndarray, bucket: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows, given by hash and minimiser, a smaller doc_id among these has too."""
    order = np.lexsort((doc, window))
    fresh = np.r_[True, window[order][1:] != window[order][:-1]][:len(order)]
    owner = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    settled = np.zeros(len(order), bool)
    settled[order] = (doc[order] > doc[owner]) & (bucket[order] == bucket[owner])
    return settled


def _covered(at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word ranges that windows cover, by text and place: a window of each, first word, end."""
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (np.diff(at) > WINDOW)][:len(at)])
    last = np.r_[first[1:], len(at)][:len(first)] - 1
    return first, at[first], at[last] + WINDOW


def packed_stretches(texts: DataFrame) -> DataFrame:
    """What has to be compared across tasks, and what is settled already.

    Rows with ``words`` are stretches: ``bucket``, the document's ``doc_id`` and ``row`` key, the
    number ``first`` of their first word. Rows without are ranges known to repeat, up to ``end``.
    """
    schema = "bucket long, doc_id long, row long, first long, end long, words string"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for low, high in byte_batches(np.diff(bounds), BLOCK_BYTES):
                yield from pack_block(batch.slice(low, high - low), data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low])

    def pack_block(batch: pa.RecordBatch, block: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, starts = word_hashes(block, bounds, fold_case=False)
        bucket, first, last = stretches(hashes, starts)
        numbers = batch.column("numbers")
        text = np.repeat(np.arange(batch.num_rows), numbers.value_lengths().fill_null(0).to_numpy())
        numbers = numbers.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        keys = batch.column("row").to_numpy()
        once = np.zeros(batch.num_rows, bool)
        once[np.unique(keys, return_index=True)[1]] = True  # repeated rows share a key and a result
        text, numbers = text[once[text]], numbers[once[text]]
        large = numbers < 0
        some = np.searchsorted(first, starts[text]) + np.where(large, -1 - numbers, numbers)
        order = np.argsort(some)
        text, large, some = text[order], large[order], some[order]
        # Compare the windows of this block with each other.
        sizes = last[some] - first[some] + 1
        own = np.repeat(np.arange(len(some)), sizes)
        at = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[some][own]
        window = _rolled(hashes, WINDOW)[at]
        ids = batch.column("doc_id").fill_null(0).to_numpy()
        settled = _settled(window, bucket[some][own], ids[text][own])
        known, begin, end = _covered(at[settled], text[own][settled])
        known = text[own][settled][known]
        # The rest travels: whole stretches, or single windows where a bucket would be too large.
        single = np.flatnonzero(~settled & large[own])
        whole = np.flatnonzero((np.bincount(own[~settled], minlength=len(some)) > 0) & ~large)
        texts = np.r_[known, text[whole], text[own][single]]
        begins, ends = word_spans(block, bounds)
        raw = block.tobytes()
        words = [raw[a:b] for a, b in zip(begins[np.r_[first[some][whole], at[single]]].tolist(),
                                          ends[np.r_[last[some][whole], at[single]] + WINDOW - 1].tolist(), strict=True)]
        yield pa.RecordBatch.from_pydict({
            "bucket": np.r_[keys[known], bucket[some][whole], window[single].view(np.int64)],
            "doc_id": ids[texts], "row": keys[texts],
            "first": np.r_[begin, first[some][whole], at[single]] - starts[texts],
            "end": np.r_[end, np.zeros(len(words), np.int64)] - starts[texts],
            "words": pa.array([None] * len(known) + words, pa.binary()).cast(pa.string())})

    return texts.select("doc_id", "row", "text", "numbers").mapInArrow(pack, schema)


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All word ranges that a smaller doc_id has too, from stretches in order of their buckets."""
    for batch in whole_groups(batches, "bucket", BLOCK_BYTES):
        travelled = batch.column("words").is_valid()
        yield batch.filter(pc.invert(travelled)).select(["row", "first", "end"])
        batch = batch.filter(travelled)
        bucket, doc, row, first = (batch.column(c).to_numpy() for c in ("bucket", "doc_id", "row", "first"))
        hashes, starts = word_hashes(*text_bytes(batch.column("words")), fold_case=False)
        count = np.diff(starts) - WINDOW + 1
        own = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        again = np.flatnonzero(_settled(_rolled(hashes, WINDOW)[starts[own] + inner], bucket[own], doc[own]))
        known, begin, end = _covered((first[own] + inner)[again], own[again])
        yield pa.RecordBatch.from_pydict({"row": row[own[again][known]], "first": begin, "end": end})


def repeated_ranges(texts: DataFrame, scratch: Scratch, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Word ranges (``first`` up to before ``end``) of each ``row`` that an earlier doc_id has."""
    shared = scratch.write("shared-stretches", shared_stretches(
        texts.where("doc_id is not null and text is not null"), large_bucket))
    # Joined like the ranges in the end, so that Spark moves the texts to their rows once for both.
    return (packed_stretches(texts.join(shared, "row", "left")).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_compare_buckets, "row long, first long, end long"))


def without_ranges(text: str, ranges: str) -> Column:
    """How many words a text has, how many lie in ``ranges``, and the others joined by one space."""

    @F.arrow_udf("n_words long, n_removed long, text string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, spans in batches:
            sizes, removed, texts = [], [], []
            for whole, own in zip(column.cast(pa.binary()), spans, strict=True):
                words = (whole.as_py() or b"").split()
                sizes.append(len(words))
                if own.is_valid:
                    steps = (np.bincount(own.values.field("first").to_numpy(), minlength=len(words) + 1)
                             - np.bincount(own.values.field("end").to_numpy(), minlength=len(words) + 1))
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:-1] == 0).tolist()]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["n_words", "n_removed", "text"])

    return cut(text, ranges)


def remove_repeated_passages(docs: DataFrame, scratch: Scratch, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` for every row of ``docs``.

    Words are separated by ASCII white space and compared as they are. Every word goes that
    lies in a stretch of 13 words which a document with a smaller doc_id holds too; the
    rest is joined by one space. All stretches are judged on the texts as they came in. Null
    texts count as empty. A row without doc_id has no place in that order: it stays whole, and
    costs no other row a word. Rows with equal doc_id never cost each other words. Other
    columns are ignored whatever their names.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    ranges = (repeated_ranges(texts, scratch, large_bucket).groupBy("row")
              .agg(F.collect_set(F.struct("first", "end")).alias("ranges")))
    return (texts.join(ranges, "row", "left").select("doc_id", without_ranges("text", "ranges").alias("kept"))
            .select("doc_id", "kept.n_words", "kept.n_removed", "kept.text"))
