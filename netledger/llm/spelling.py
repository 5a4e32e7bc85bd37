"""Grouping of spelling variants: words one letter apart, found through an FM-index.

If two words differ by one letter, they agree on the first or on the second half of the
shorter one. Words that may agree on a half are brought together and written down in a row,
delimited. The suffix ranks of this text form an FM-index, one for each direction of reading.
A search scheme matches one half exactly, from the delimiter on, and goes on across the other
half with one letter replaced or put in; every state is an interval of suffix ranks. As both
ends of a word are delimited, a scheme grows its match in one direction only: the one for
second halves reads all words backwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.batches import whole_groups
from netledger.llm.suffixes import SuffixTable
from netledger.llm.utf8 import text_bytes
from netledger.session import Scratch

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 5, 3
#: A word is a variant of a near one that occurs this many times as often.
MORE_FREQUENT = 2
BLOCK_BYTES = 4 << 20
#: Words that share a half are searched in blocks of so many.
LARGE_GROUP = 20_000
STATES = 1 << 16


def letter_runs(text: str) -> Column:
    """The maximal runs of Latin letters of a text in order, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(LETTERS), F.lit(0))


class WordIndex:
    """An FM-index over delimited words, given as symbols from 1 up and n + 1 offsets.

    Matches are read from the start of a word on. The text holds the words backwards, so that
    a step forward in a word is a step back in the text, which an FM-index can take.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray):
        count = len(starts) - 1
        self.bounds = starts + np.arange(count + 1)  # of the delimiters
        text = np.zeros(len(symbols) + count + 1, np.int64)
        text[np.arange(len(symbols)) + np.repeat(np.arange(count), np.diff(starts)) + 1] = symbols
        text = text[::-1].copy()
        self.size = len(text)
        self.order = SuffixTable(text, np.full(self.size, self.size)).order
        self.last = text[self.order - 1]  # the symbol before each suffix, in suffix order
        self.ranks = np.sort(self.last * (self.size + 1) + np.arange(self.size))
        self.alphabet = np.unique(symbols)

    def step(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of matches that go on with ``symbol``."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self.ranks, base + low), np.searchsorted(self.ranks, base + high)

    def ways(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that may follow each match: the match's number, and the letter."""
        few = high - low < len(self.alphabet)
        size = np.where(few, high - low, 0)
        match = np.repeat(np.arange(len(low)), size)
        letter = self.last[np.arange(len(match)) - np.repeat(np.cumsum(size) - size, size) + low[match]]
        many = np.flatnonzero(~few)
        pairs = np.unique(match * (self.size + 1) + letter)
        match, letter = np.divmod(pairs[pairs % (self.size + 1) > 0], self.size + 1)
        return (np.r_[match, np.repeat(many, len(self.alphabet))], np.r_[letter, np.tile(self.alphabet, len(many))])

    def word(self, low: np.ndarray) -> np.ndarray:
        """The number of the word that a whole match, delimiters included, stands for."""
        return np.searchsorted(self.bounds, self.size - 1 - self.order[low]) - 1


def near_words(index: WordIndex, symbols: np.ndarray, starts: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, indexed word) where one letter of the query is replaced or one is put in,
    after its first ``exact`` letters."""
    lengths = np.diff(starts)
    queries = np.arange(len(lengths))
    low, high = index.step(np.zeros_like(queries), np.full_like(queries, index.size), np.zeros_like(queries))
    wrong = [np.zeros(0, np.int64)] * 3  # matches with their error made: query, low, high
    found = []
    for at in range(int(lengths.max(initial=-1)) + 1):
        alive = (lengths[queries] >= at) & (high > low)
        queries, low, high = queries[alive], low[alive], high[alive]
        if not len(queries) and not len(wrong[0]):
            break
        inside = lengths > at
        wanted = np.zeros(len(lengths), np.int64)
        wanted[inside] = symbols[starts[:-1][inside] + at]  # the delimiter follows the last letter
        free = np.flatnonzero(exact[queries] <= at)
        match, letter = index.ways(low[free], high[free])
        match = free[match]
        other = letter != wanted[queries[match]]
        match, letter = match[other], letter[other]
        begin, end = index.step(low[match], high[match], letter)
        some = end > begin
        query, begin, end = queries[match][some], begin[some], end[some]
        # One letter more: the match still waits for the query's letter. One replaced: it goes on.
        waiting = [np.r_[a, b] for a, b in zip(wrong, (query, begin, end), strict=True)]
        begin_next, end_next = index.step(waiting[1], waiting[2], wanted[waiting[0]])
        on = end_next > begin_next
        waiting = [waiting[0][on], begin_next[on], end_next[on]]
        done = lengths[waiting[0]] == at
        found.append((waiting[0][done], index.word(waiting[1][done])))
        replaced = inside[query]
        wrong = [np.r_[a[~done], b[replaced]] for a, b in zip(waiting, (query, begin, end), strict=True)]
        low, high = index.step(low, high, wanted[queries])
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (queries, queries)


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every group that shares a half; each pair comes in both directions."""
    for batch in whole_groups(batches, "part", BLOCK_BYTES):
        words, counts = batch.column("word"), batch.column("n").to_numpy()
        indexed, exact = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("indexed", "exact"))
        data, bounds = text_bytes(words)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
        starts = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][bounds]
        symbols = np.unique(codes, return_inverse=True)[1] + 1
        backwards = batch.column("backwards").to_numpy(zero_copy_only=False)
        for side in (False, True):
            rows = np.flatnonzero(backwards == side)
            held = rows[indexed[rows]]
            held = held[np.unique(words.take(pa.array(held)).dictionary_encode().indices.to_numpy(), return_index=True)[1]]
            asked = rows[exact[rows] > 0]
            if not len(held) or not len(asked):
                continue
            index = WordIndex(*_taken(symbols, starts, held, side))
            for low in range(0, len(asked), STATES):
                some = asked[low:low + STATES]
                query, near = near_words(index, *_taken(symbols, starts, some, side), exact[some])
                a, b = np.r_[some[query], held[near]], np.r_[held[near], some[query]]
                yield pa.RecordBatch.from_pydict({"word": words.take(pa.array(a)), "n": counts[a],
                                                  "near": words.take(pa.array(b)), "near_n": counts[b]})


def _taken(symbols: np.ndarray, starts: np.ndarray, rows: np.ndarray, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of some words, each read backwards if asked, and their offsets."""
    sizes = np.diff(starts)[rows]
    own = np.r_[0, np.cumsum(sizes)]
    inner = np.arange(own[-1]) - np.repeat(own[:-1], sizes)
    inner = np.repeat(sizes, sizes) - 1 - inner if backwards else inner
    return symbols[np.repeat(starts[:-1][rows], sizes) + inner], own


def near_pairs(counts: DataFrame, scratch: Scratch, large_group: int = LARGE_GROUP) -> DataFrame:
    """All ordered pairs of ``word``s one letter apart, as ``word``, ``n``, ``near``, ``near_n``."""
    size, shorter = F.char_length("word"), F.col("shorter")
    half = F.floor(shorter / 2).cast("int")
    # A word meets those of its own length and longer ones by one under its own halves, and
    # shorter ones under the halves these have.
    entries = (counts.withColumn("shorter", F.explode(F.array(size, size - 1)))
               .withColumn("side", F.explode(F.array(
                   F.struct(F.lit(False).alias("backwards"), half.alias("shared"), F.expr("left(word, int(shorter / 2))").alias("half")),
                   F.struct(F.lit(True).alias("backwards"), (shorter - half).alias("shared"),
                            F.expr("right(word, shorter - int(shorter / 2))").alias("half")))))
               .select("word", "n", "side.backwards", F.xxhash64("side.backwards", "shorter", "side.half").alias("key"),
                       F.when(shorter == size, F.col("side.shared")).otherwise(0).cast("long").alias("exact")))
    entries = scratch.write("halves", entries)
    large = (entries.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > large_group)
             .select("key", F.ceil(F.col("rows") / large_group).cast("int").alias("blocks")))
    # Each word of a large group is indexed in one block and searched for in all.
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (entries.join(large, "key", "left")
              .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("indexed", F.col("block") == F.pmod(F.xxhash64("word"), blocks))
              .where("indexed or exact > 0")
              .select(F.xxhash64("key", "block").alias("part"), "word", "n", "backwards", "exact", "indexed"))
    return (placed.repartition("part").sortWithinPartitions("part")
            .mapInArrow(_search_groups, "word string, n long, near string, near_n long").distinct())


def group_spellings(words: DataFrame, scratch: Scratch, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                    large_group: int = LARGE_GROUP) -> DataFrame:
    """The usual form of every word: ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.

    ``words`` holds one row per occurrence, in a column ``word``; nulls don't count, other
    columns are ignored. Words of at least ``min_letters`` code points and ``min_count``
    occurrences take part. ``n_near`` of them are one replaced, missing or additional code
    point away. ``form`` is the most frequent of these (ties: first in code-point order) if it
    occurs at least twice as often as the word, else null; ``root`` is where following forms
    from word to word ends. A table without such words gives no rows.
    """
    counts = scratch.write("word-counts", words.groupBy("word").agg(F.count("word").alias("n"))
                           .where((F.col("n") >= min_count) & (F.char_length("word") >= min_letters)))
    pairs = near_pairs(counts, scratch, large_group)
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = F.col("best.near_n") >= MORE_FREQUENT * F.col("n")
    forms = scratch.write("forms", counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, F.col("best.near_n")).alias("form_n")))
    # Every form is twice as frequent as its word, so chains are short; each round halves them.
    roots, round_ = scratch.write("roots-0", forms.where("form is not null").select("word", F.col("form").alias("root"))), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.write(f"roots-{round_ + 1}", roots.join(further, "root", "left")
                              .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        scratch.drop(f"roots-{round_}")
        roots, round_ = moved.select("word", "root"), round_ + 1
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n",
                                                    F.coalesce("root", "word").alias("root"))
