"""Whole-batch work on the UTF-8 bytes of an Arrow text column, without a Python object per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix64(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets between its rows; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_batches(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes each; a longer row stands alone."""
    start, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and total + size > limit:
            yield start, row
            start, total = row, 0
        total += size
    if len(sizes):
        yield start, len(sizes)


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of every row, and the n + 1 offsets between rows.

    Words are separated by ASCII white space; A-Z count as a-z unless ``fold_case`` is off.
    The bytes are read in chunks that end between words, so memory beyond the result stays
    bounded.
    """
    space = np.zeros(256, bool)
    space[_SPACES] = True
    fold = np.arange(256, dtype=np.uint64)
    if fold_case:
        fold[65:91] += np.uint64(32)
    values = mix64(fold + np.uint64(_ODD))
    inverse = np.uint64(pow(_ODD, -1, 1 << 64))
    powers = np.cumprod(np.r_[np.uint64(1), np.full(CHUNK_BYTES, _ODD, np.uint64)])
    inverses = np.cumprod(np.r_[np.uint64(1), np.full(CHUNK_BYTES, inverse, np.uint64)])
    edges = np.unique(bounds)
    hashes, begins, low = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while low < len(data):
        high = min(low + CHUNK_BYTES, len(data))
        if high < len(data):
            high = _word_end(space, data, edges, low, high)
        if high - low >= len(powers):
            powers = np.cumprod(np.r_[np.uint64(1), np.full(high - low, _ODD, np.uint64)])
            inverses = np.cumprod(np.r_[np.uint64(1), np.full(high - low, inverse, np.uint64)])
        part = data[low:high]
        word = ~space[part]
        fresh = np.r_[True, ~word[:-1]]  # whether the byte before belongs to no word of this row
        inner = edges[np.searchsorted(edges, low):np.searchsorted(edges, high)] - low
        fresh[inner] = True
        first = np.flatnonzero(word & fresh)
        last = np.flatnonzero(word & np.r_[fresh[1:] | ~word[1:], True]) + 1
        sums = np.r_[np.uint64(0), np.cumsum(values[part] * powers[:len(part)])]
        hashes.append(mix64((sums[last] - sums[first]) * inverses[first] + (last - first).astype(np.uint64)))
        begins.append(first + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), bounds)


def _word_end(space: np.ndarray, data: np.ndarray, edges: np.ndarray, low: int, high: int) -> int:
    """The last place in (low, high] where no word is cut, or the next one after it."""
    gaps = np.flatnonzero(space[data[low:high]])
    edge = edges[np.searchsorted(edges, high, side="right") - 1]
    best = max(low + int(gaps[-1]) + 1 if len(gaps) else low, int(edge))
    if best > low:
        return best
    edge = int(edges[np.searchsorted(edges, high)])
    while high < edge:
        gaps = np.flatnonzero(space[data[high:min(high + CHUNK_BYTES, edge)]])
        if len(gaps):
            return high + int(gaps[0])
        high = min(high + CHUNK_BYTES, edge)
    return edge


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words that ``word_hashes`` finds begin and end, in bytes."""
    space = np.zeros(256, bool)
    space[_SPACES] = True
    word = ~space[data]
    fresh = np.r_[True, ~word[:-1]][:len(data)]
    fresh[bounds[bounds < len(data)]] = True
    return np.flatnonzero(word & fresh), np.flatnonzero(word & np.r_[fresh[1:] | ~word[1:], True][:len(data)]) + 1
