"""Deduplication, search and URL rules against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from netledger.llm import components, jobs, line_dedup, nearest, shingle_join, url_filter, vector_dedup
from netledger.session import Scratch

RNG = np.random.default_rng(4)


def smallest_reachable(nodes, links):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(frame, Scratch(spark), "c").collect()}
    assert found == smallest_reachable({n for link in links for n in link}, links)
    assert components.connected_components(frame.limit(0), Scratch(spark), "c").count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, copies, scaled copies, and vectors that take no part."""
    base = RNG.normal(size=(60, 16))
    near = base[:, None] + RNG.normal(size=(60, 8, 16)) * np.linspace(0.02, 0.5, 8)[:, None]
    rows = [v.tolist() for v in near.reshape(-1, 16)] + [base[0].tolist()] * 9 + [(2 * base[1]).tolist(), base[1].tolist()]
    rows += [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, []]
    return spark.createDataFrame([*enumerate(rows), (None, rows[0])], "vec_id long, embedding array<double>")


def usable(frame):
    rows = [r for r in frame.where("vec_id is not null").orderBy("vec_id").collect()
            if r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    x = np.array([r[1] for r in rows])
    return [r[0] for r in rows], x / np.linalg.norm(x, axis=1, keepdims=True)


def test_near_duplicate_vectors_match_brute_force(spark, vectors):
    ids, x = usable(vectors)
    near = x @ x.T
    assert not ((near > 0.95 - 1e-9) & (near < 0.95 + 1e-9)).any()
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near >= 0.95, 1)), strict=True)]
    label = smallest_reachable([r[0] for r in vectors.where("vec_id is not null").collect()], links)
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(vectors, Scratch(spark)).collect()}
    assert found.pop(None)["component_id"] is None and len(found) == len(label)
    missed = sum((near >= 0.95).sum(1) - 1) - sum(r["n_links"] for r in found.values())
    assert 0 <= missed <= 0.01 * 2 * len(links)
    assert np.mean([label[i] == r["component_id"] for i, r in found.items()]) > 0.98
    assert vector_dedup.near_duplicate_vectors(vectors.limit(0), Scratch(spark)).count() == 0


def around(centre, cosine, count):
    """Random vectors whose cosine with each other is about ``cosine``."""
    spread = np.sqrt((1 / cosine - 1) / len(centre))
    return centre / np.linalg.norm(centre) + spread * RNG.normal(size=(count, len(centre)))


@pytest.mark.parametrize("kind", ["two near copies", "one tight group", "tight group among others", "common mean"])
def test_near_duplicates_are_found_wherever_vectors_lie(spark, kind):
    centre = RNG.normal(size=32)
    x = {"two near copies": lambda: around(centre, 0.99, 2),
         "one tight group": lambda: around(centre, 0.955, 1500),
         "tight group among others": lambda: np.r_[around(centre, 0.955, 500), RNG.normal(size=(1500, 32))],
         "common mean": lambda: np.repeat(around(centre, 0.7, 1000), 2, 0) + 0.035 * RNG.normal(size=(2000, 32))}[kind]()
    table = spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.95).sum(1) - 1
    rows = vector_dedup.near_duplicate_vectors(table, Scratch(spark)).orderBy("vec_id").collect()
    found = np.array([row["n_links"] for row in rows])
    assert expected.sum() > 0 and (found <= expected).all()
    assert found.sum() >= 0.995 * expected.sum()


def test_nearest_vectors_match_brute_force(spark, vectors):
    ids, x = usable(vectors)
    got = nearest.nearest_neighbours(vectors.where("vec_id % 3 = 0"), vectors, Scratch(spark)).collect()
    answers = {}
    for row in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        answers.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert set(answers) == {i for i in ids if i % 3 == 0}
    hits = 0
    for query, found in answers.items():
        scores = dict(zip(ids, (x @ x[ids.index(query)]).tolist(), strict=True))
        best = sorted((i for i in ids if i != query), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert len(found) == 5 and all(abs(scores[i] - s) < 1e-12 for i, s in found)
        hits += len({i for i, _ in found} & set(best))
    assert hits >= 0.95 * 5 * len(answers)
    assert nearest.nearest_neighbours(vectors, vectors.limit(0), Scratch(spark)).count() == 0


def shingles(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", folded) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_document_groups_match_brute_force(spark):
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = ["", None, " \n", "one two", "One  TWO", "one two three", "é É", "a b c d e", "a b c d e f"]
    for size in (6, 12, 40, 150, 900):
        for _ in range(6):
            words = RNG.choice(vocabulary, size).tolist()
            texts += [" ".join(words), " ".join(words).upper()]
            for changes in (1, 2, size // 40, size // 20):
                for place in RNG.integers(0, size, changes):
                    words = [*words[:place], "new", *words[place + 1:]]
                texts.append(" ".join(words))
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (None, "a b c d e")], "doc_id long, text string")
    sets = [shingles(text) for text in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = smallest_reachable(range(len(sets)), links)
    rows = shingle_join.link_documents(docs.withColumn("n", F.lit(1)), Scratch(spark)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row["doc_id"] is None:
            assert row["component_id"] is None
        else:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), label[row["doc_id"]])
    assert shingle_join.link_documents(docs.limit(0), Scratch(spark)).count() == 0


def test_later_copies_of_long_runs_go(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    lines = [" ".join(f"l{i}x{j}" for j in range(20)) for i in range(6)]
    texts = {
        1: f"start\n{passage}\nshared line",
        2: f"shared line\n{passage}\n\nend",
        3: "\n".join(lines),
        4: "\n".join(["other", *lines[1:5], "", "tail"]),
        5: "\n".join(lines[:2]),  # 40 words: too short a run
        6: f"{passage}\n{passage}",
        7: None, 8: "", 9: "\n\n",
    }
    docs = spark.createDataFrame([*texts.items(), (1, texts[1]), (None, passage)], "doc_id long, text string")
    rows = line_dedup.remove_repeated_lines(docs.withColumn("place", F.lit("x")), Scratch(spark)).collect()
    kept = {row["doc_id"]: row["text"] for row in rows}
    assert len(rows) == len(texts) + 2
    # Documents without an id come first, so their copy is the one that stays.
    assert kept[None] == passage and kept[1] == "start\nshared line" and kept[2] == "shared line\n\nend"
    assert kept[3] == texts[3] and kept[4] == "other\n\ntail" and kept[5] == texts[5] and kept[6] == ""
    assert kept[7] is None and kept[8] == "" and kept[9] == "\n\n"
    assert line_dedup.remove_repeated_lines(docs.limit(0), Scratch(spark)).count() == 0


def test_url_rules_by_longest_match(spark):
    urls = {"http://a.com/x": ("com/", "allow"), "https://WWW.Example.com/en/1?q": ("www.example.com/en/", "allow"),
            "http://blog.example.com/en/": ("example.com/en/", "block"), "http://example.com/de/": ("com/", "allow"),
            "http://x.net/es/9#top": ("net/es/", "block"), "http://x.net/de/": (None, "allow"),
            "http://a.com": (None, "allow"), "a.com/x": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
            "http://notexample.com/en/": ("com/", "allow"), "http://net/fr/": ("net/fr/", "block"), "http://a.com/x/": ("com/", "allow")}
    pages = spark.createDataFrame([*enumerate(urls), (0, next(iter(urls)))], "page_id long, url string").withColumn("rule", F.lit(1))
    for rules, expected in ((jobs.URL_RULES, urls), ([], dict.fromkeys(urls, (None, "allow")))):
        rows = url_filter.judge_urls(pages, url_filter.rule_table(spark, rules), Scratch(spark)).collect()
        assert len(rows) == len(urls) + 1
        for row in rows:
            assert (row["rule"], row["verdict"]) == expected[row["url"]], row


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30_000).select(F.concat(F.lit("site"), "id").alias("key"))
    listed = universe.where(F.xxhash64("key") % 10 == 0)
    cascade = url_filter.BloomCascade.build(listed, universe, Scratch(spark), "test")
    assert len(cascade.levels) > 2
    assert universe.where(cascade.contains(F.col("key")) != (F.xxhash64("key") % 10 == 0)).count() == 0


def test_overlapping_repeats_keep_their_first_copy(spark):
    line = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, "\n".join([line] * 5)), (2, "\n".join([line] * 3))], "doc_id long, text string")
    kept = {row["doc_id"]: row["text"].count("w0") for row in line_dedup.remove_repeated_lines(docs, Scratch(spark)).collect()}
    assert kept[1] >= 3 and kept[2] == 0
