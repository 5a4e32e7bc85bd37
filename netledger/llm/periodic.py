"""Detection of periodic runs: stretches of a text that repeat a phrase over and over.

The words of many texts are sorted as suffixes at once (see ``suffixes``). Suffixes with a
common prefix of d words form an interval of the suffix array. A phrase of d words that
occurs twice in a row, followed by another word than it started with, shows as two suffixes
of one such interval that lie d places apart and part right there, in different children of
the interval. It is enough to look for the partners of the suffixes in the smaller children,
so n words take n log n looks. Every run holds one such square at its end; rotating it to the
left as far as the words agree gives the run. No tree is built, only arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.suffixes import SuffixTable, nearest_below
from netledger.llm.utf8 import byte_batches, mix64, text_bytes, word_hashes

MIN_WORDS, MIN_REPEATS = 6, 4
BLOCK_BYTES = 2 << 20
LOOKS = 1 << 20


def periodic_runs(hashes: np.ndarray, starts: np.ndarray, min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and smallest period of every run of at least ``min_words`` words and
    ``min_repeats`` (two or more) periods, by first word and period.

    ``hashes`` holds the words of all texts, ``starts`` the n + 1 offsets between texts.
    """
    lengths = np.diff(starts)
    own = mix64(np.arange(1, len(lengths) + 1))
    table = SuffixTable(mix64(hashes ^ np.repeat(own, lengths)), np.repeat(starts[1:], lengths))
    shared = np.zeros(len(hashes) + 1, np.int64)  # common prefix with the suffix before, in suffix order
    tied = np.flatnonzero(np.diff(table.levels[0][table.order]) == 0) + 1
    shared[tied] = table.common_prefix(table.order[tied - 1], table.order[tied])
    low, high = nearest_below(shared, tied, -1), nearest_below(shared, tied, 1)
    # An interval of m suffixes cannot hold a phrase that occurs more than m times in a row.
    large = high - low >= min_repeats
    stop = nearest_below(shared, tied, 1, strict=False)[large]
    tied, low, high = tied[large], low[large], high[large]
    # Each place where an interval parts begins a child; the interval's first child begins with it.
    key = low * (len(hashes) + 1) + high
    by = np.argsort(key, kind="stable")
    key, tied, low, high, stop = key[by], tied[by], low[by], high[by], stop[by]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    depth = shared[tied]
    key, low, high, depth = (np.r_[x, x[first]] for x in (key, low, high, depth))
    begin, end = np.r_[tied, low[first]], np.r_[stop, tied[first]]
    by = np.lexsort((end - begin, key))
    smaller = by[np.r_[key[by][1:] == key[by][:-1], False][:len(by)]]  # all but an interval's largest child
    squares = [np.zeros(0, np.int64)]
    sizes = (end - begin)[smaller]
    cuts = np.unique(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + LOOKS, LOOKS)))
    for some in np.split(smaller, cuts):
        sizes = end[some] - begin[some]
        child = np.repeat(some, sizes)
        slot = np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[child]
        place, far = table.order[slot], depth[child]
        for other, square in ((place + far, place), (place - far, place - far)):
            there = table.rank[np.clip(other, -1, len(hashes))]
            found = ((there >= low[child]) & (there < high[child]) & (other >= 0)
                     & ((there < begin[child]) | (there >= end[child])))
            squares.append(square[found] * (len(hashes) + 1) + far[found])
    at, period = np.divmod(np.unique(np.concatenate(squares)), len(hashes) + 1)
    start, end = at - table.common_before(at, at + period), at + 2 * period
    long = end - start >= np.maximum(min_words, min_repeats * period)
    start, end, period = start[long], end[long], period[long]
    # A run is also found with multiples of its period.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    smallest = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    by = np.lexsort((period, start))
    return start[by], end[by], period[by]


def collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text`` joined by one space, without those that repeat a run's first period."""
    words = text.split()
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words if not runs else [words[i] for i in np.flatnonzero(kept).tolist()])


def describe_runs(text: str = "text") -> Column:
    """The periodic runs of a text and the text without their repeats, as one struct."""

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found, texts = [], []
            data, bounds = text_bytes(column)
            for low, high in byte_batches(np.diff(bounds), BLOCK_BYTES):
                part = bounds[low:high + 1]
                hashes, starts = word_hashes(data[part[0]:part[-1]], part - part[0], fold_case=False)
                start, end, period = periodic_runs(hashes, starts)
                row = np.searchsorted(starts, start, side="right") - 1
                runs = np.stack([start - starts[row], end - start, period], axis=1)
                cuts = np.searchsorted(row, np.arange(high - low + 1))
                for i in range(high - low):
                    found.append(runs[cuts[i]:cuts[i + 1]])
                    texts.append(collapsed(data[part[i]:part[i + 1]].tobytes(), found[-1].tolist()))
            offsets = np.r_[0, np.cumsum([len(r) for r in found])].astype(np.int32)
            flat = np.concatenate([np.zeros((0, 3), np.int64), *found])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(c)) for c in flat.T], ["start", "length", "period"])),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return describe(text)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space and compared as they are. A run is a stretch of
    words with smallest period p (words p apart are the same) that no neighbouring word
    extends, of at least 6 words and 4 periods. ``runs`` lists them by ``start`` (a word number
    from 0) and ``period``, with their ``length`` in words. ``collapsed`` holds the words that
    are left when every run is cut to its first period, joined by one space. Null and empty
    texts have no runs and become empty. Rows are independent of each other: repeated rows
    give repeated results, and other columns are ignored whatever their names.
    """
    described = docs.select("doc_id", describe_runs().alias("found"))
    return described.select("doc_id", "found.runs", "found.collapsed")
