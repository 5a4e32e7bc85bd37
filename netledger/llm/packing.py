"""Packing documents into training windows of several lengths.

Documents are tokenised and packed in blocks inside the tasks that read them, so nothing is
shuffled. Within a block every document is routed by length to a tier (1,024, 512, 256 ...
tokens). The longest tier's windows are opened by its own documents, and the gap each leaves
is filled from the shorter tiers, best fit first; a last piece may be cut so that a window is
exactly full. The windows are then dealt to step groups of equal attention cost.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from netledger.llm.utf8 import byte_batches

WINDOW = 1024
TIERS = (1024, 512, 256)
BLOCK_BYTES = 16 << 20
STEP_WINDOWS = 64
END_OF_DOCUMENT = 0
#: How byte-level BPE vocabularies of this family split a text before merging, and the one
#: special string that is a single token wherever a text holds it.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
END_OF_TEXT = "<|endoftext|>"
#: Runs of so much white space are split off before the pattern sees them: it fails from about
#: a million characters on. The characters are those that \s stands for in the pattern.
BLANKS = 100_000
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % BLANKS)

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("sequence_length", T.LongType()),
    T.StructField("step_group", T.LongType()),
])


def byte_pair_encoder(ranks: bytes, pattern: str = WORD_PATTERN) -> tiktoken.Encoding:
    """The encoder of a rank file: one base64 token and its id on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: len(merges)})


def text_encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """A function from a text of any kind to its token ids."""
    words = byte_pair_encoder(ranks)
    whole = cache(lambda: byte_pair_encoder(ranks, r"[\s\S]+"))  # does not split; seldom needed

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= BLANKS else ():
            # As in the pattern, the last blank before a word is not part of the run.
            end = run.end()
            if end < len(text) and not text.startswith(END_OF_TEXT, end):
                end -= 1
            ids += words.encode(text[done:run.start()], allowed_special="all")
            ids += whole().encode_ordinary(text[run.start():end])
            done = end
        return ids + words.encode(text[done:], allowed_special="all")

    return encode


def fill_windows(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Windows of (document, start, length) pieces that hold every token exactly once.

    All windows are exactly as long as a tier except those of the last, shortest leftovers,
    which are cut into lengths that are powers of two.
    """
    longest = tiers[0]
    windows, short = [], []  # short: (length, document, start) of what is under a whole window, by length
    for doc, length in enumerate(lengths):
        full = length // longest
        windows += [[(doc, k * longest, longest)] for k in range(full)]
        if length % longest:
            short.append((length % longest, doc, full * longest))
    short.sort()
    for size, floor in zip(tiers, (*tiers[1:], 0), strict=True):
        while short and short[-1][0] > floor and sum_reaches(short, size):
            window, gap, best = [], size, len(short) - 1
            while gap:
                # The longest piece that fits, or else the shortest one, cut to fit.
                length, doc, start = short.pop(max(best, 0))
                taken = min(gap, length)
                window.append((doc, start, taken))
                gap -= taken
                if length > taken:
                    insort(short, (length - taken, doc, start + taken))
                best = bisect_right(short, (gap, len(lengths))) - 1
            windows.append(window)
    return windows + power_windows(short)


def sum_reaches(pieces: list[tuple[int, int, int]], size: int) -> bool:
    """Whether the pieces hold at least ``size`` tokens."""
    total = 0
    for length, _, _ in reversed(pieces):
        total += length
        if total >= size:
            return True
    return False


def power_windows(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Lay pieces end to end and cut them at the powers of two their total is made of."""
    left, windows = sum(length for length, _, _ in pieces), []
    queue = list(pieces)
    while left:
        gap = 1 << (left.bit_length() - 1)
        left -= gap
        window = []
        while gap:
            length, doc, start = queue.pop()
            taken = min(gap, length)
            window.append((doc, start, taken))
            gap -= taken
            if length > taken:
                queue.append((length - taken, doc, start + taken))
        windows.append(window)
    return windows


def balance_steps(sizes: list[int], step_windows: int = STEP_WINDOWS) -> list[int]:
    """A step group for every window, such that groups cost about equal attention work."""
    groups = [(0, group) for group in range(max(1, round(sum(sizes) / (step_windows * WINDOW))))]
    chosen = [0] * len(sizes)
    for window in sorted(range(len(sizes)), key=lambda w: -sizes[w]):
        cost, group = groups[0]
        chosen[window] = group
        heapq.heapreplace(groups, (cost + sizes[window] ** 2, group))
    return chosen


def pack_documents(docs: DataFrame, ranks_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack every text of ``docs`` into windows of at most 1,024 tokens; one row per piece.

    A document is its token ids followed by id 0 (null and empty texts: id 0 alone).
    ``ids`` holds a piece's little-endian unsigned 32-bit ids, ``start`` the document's ids
    before it, ``offset`` its place in the window ``sequence_id``. Windows are whole tiers,
    but for at most ten short ones in each block of ``block_bytes`` of text. Repeated rows
    are packed as often as they occur; other columns are ignored.
    """
    with open(os.fspath(ranks_path), "rb") as file:
        ranks = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks)
        end = [END_OF_DOCUMENT]
        task = TaskContext.get().partitionId() << 40
        made = steps = 0
        names, coded, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal made, steps
            windows = fill_windows([len(ids) for ids in coded])
            sizes = [sum(length for _, _, length in window) for window in windows]
            groups = balance_steps(sizes)
            rows = []
            for number, (window, size, group) in enumerate(zip(windows, sizes, groups, strict=True)):
                offset = 0
                for doc, start, length in window:
                    rows.append((names[doc], start, length, coded[doc][start:start + length].tobytes(),
                                 len(coded[doc]), task + made + number, offset, size, task + steps + group))
                    offset += length
            made += len(windows)
            steps += max(groups, default=0) + 1
            for low in range(0, len(rows), 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, pa.binary() if field.name == "ids" else pa.int64())
                     for field, values in zip(PIECES, zip(*rows[low:low + 4096], strict=True), strict=True)],
                    names=PIECES.names)

        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            for first, last in byte_batches(sizes, 1 << 20):
                names += ids[first:last].to_pylist()
                coded += [np.array(encode(text or "") + end, "<u4")
                          for text in texts[first:last].to_pylist()]
                held += int(sizes[first:last].sum())
                if held >= block_bytes:
                    yield from packed()
                    names, coded, held = [], [], 0
        if names:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
