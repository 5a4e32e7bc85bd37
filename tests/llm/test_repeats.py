"""Passages, periodic runs and spelling variants against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from netledger.llm import passages, periodic, spelling
from netledger.session import Scratch


def runs_by_hand(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                end = at + period
                smaller = any(words[start:end - p] == words[start + p:end] for p in range(1, period))
                if at > start and end - start >= max(6, 4 * period) and not smaller:
                    found.append((start, end - start, period))
                start = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts(rng, count):
    """Word lists over small vocabularies, half of which end in a repeated phrase."""
    for _ in range(count):
        words = [str(rng.randint(0, rng.choice([0, 1, 2, 9]))) for _ in range(rng.choice([0, 1, 5, 6, 24, 60]))]
        if words and rng.random() < 0.5:
            start = rng.randrange(len(words))
            phrase = words[start:start + 1 + (len(words) - start) // rng.randint(3, 9)]
            words[start:] = (phrase * len(words))[:len(words) - start]
        yield words


def test_periodic_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        texts = list(made_up_texts(rng, rng.randint(0, 6)))
        starts = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
        start, end, period = periodic.periodic_runs(np.array([w for t in texts for w in t], np.uint64), starts)
        expected = [(low + s, low + s + n, p) for t, low in zip(texts, starts.tolist(), strict=False) for s, n, p in runs_by_hand(t)]
        assert list(zip(start.tolist(), end.tolist(), period.tolist(), strict=True)) == expected


def test_runs_are_cut_to_their_first_period(spark):
    texts = ["a b  a b\na b a b c", None, "", "A a a a a a a", "x " * 300_000, "ä ö " * 4 + "ä"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("own"))
    rows = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"])
            for r in periodic.find_periodic_runs(docs.unionByName(docs)).collect()}
    assert rows == {0: ([(0, 8, 2)], "a b c"), 1: ([], ""), 2: ([], ""), 3: ([(1, 6, 1)], "A a"),
                    4: ([(0, 300_000, 1)], "x"), 5: ([(0, 9, 2)], "ä ö")}
    assert periodic.find_periodic_runs(docs.limit(0)).collect() == []


def passages_by_hand(rows):
    first = {}
    for doc, text in rows:
        words = (text or "").split()
        for at in range(len(words) - 12 if doc is not None else 0):
            window = tuple(words[at:at + 13])
            first[window] = min(first.get(window, doc), doc)
    for doc, text in rows:
        words = (text or "").split()
        gone = {at + i for at in range(len(words) - 12 if doc is not None else 0) for i in range(13)
                if first[tuple(words[at:at + 13])] < doc}
        yield doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize(("large_bucket", "block"), [(passages.LARGE_BUCKET, passages.BLOCK_BYTES), (30, 2000), (1, 500)])
def test_removed_passages_equal_brute_force(spark, monkeypatch, large_bucket, block):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block)
    rng = random.Random(2)
    shared = [str(rng.randint(0, 40)) for _ in range(400)]
    rows = [(0, None), (1, ""), (None, " ".join(shared)), (2, "Word " * 50), (3, "word " * 50 + "Word " * 13)]
    for doc in range(4, 300):
        words = []
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(380)
            words += shared[at:at + rng.choice([5, 12, 13, 14, 60])] + [str(rng.randint(0, 9999)) for _ in range(rng.randint(0, 9))]
        rows.append((rng.choice([doc, doc, doc // 9]), rng.choice([" ", "\n", " \t"]).join(words)))
    rows += rows[:20]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit("own"), "n_words": F.lit(0)})
    found = passages.remove_repeated_passages(docs, Scratch(spark), large_bucket).collect()
    assert sorted(map(tuple, found), key=str) == sorted(passages_by_hand(rows), key=str)
    assert passages.remove_repeated_passages(docs.limit(0), Scratch(spark)).collect() == []


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("large_group", [spelling.LARGE_GROUP, 5])
def test_spelling_groups_equal_brute_force(spark, large_group):
    rng = random.Random(3)
    words = [w for _ in range(400) for w in ["".join(rng.choice("abcÿé") for _ in range(rng.randint(4, 8)))] * rng.choice([1, 3, 8, 20])]
    words += ["x" * 500] * 3 + ["x" * 501] * 9 + ["y" + "x" * 501] * 40 + [None] * 5
    counts = {w: n for w, n in Counter(filter(None, words)).items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=w) for w in counts}
    form = {w: f if counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}
    table = spark.createDataFrame([(w,) for w in words], "word string").withColumns({"n": F.lit("own"), "near": F.lit(1)})
    found = spelling.group_spellings(table, Scratch(spark), large_group=large_group).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert spelling.group_spellings(table.limit(0), Scratch(spark)).collect() == []


def test_letter_runs_lower_only_ascii(spark):
    text = spark.createDataFrame([("Straße ÀB-c9d",), (None,), ("",)], "text string")
    assert [r[0] for r in text.select(spelling.letter_runs("text")).collect()] == [["straße", "Àb", "c", "d"], None, []]
