"""URL rules tested through a cascade of Bloom filters.

The cascade holds the listed rule keys. Its first filter encodes them; the second encodes
those keys of the corpus that the first takes for listed by mistake; the third the listed
keys that the second then rejects, and so on until no key of the corpus is misjudged. Over
the corpus the answer is therefore exact, though a url is only tested against constants and
never joined. Everything is DataFrame expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.session import Scratch

ALLOW, BLOCK = "allow", "block"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def candidate_rules(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The rule keys that could fit a url: for every shape (labels of the host, characters of
    the path) in the rule list, the host's last labels followed by the path's first characters."""
    return F.array_distinct(F.array(*[
        F.when(F.length(path) >= length, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))
        for labels, length in shapes])) if shapes else F.array().cast("array<string>")


class BloomCascade:
    """Exact membership of a small set of keys within a large universe of keys.

    The filters' size follows the listed keys, not the universe: the first filter errs so
    rarely that its mistakes are about as many as the listed keys, every later one errs on
    about half, which keeps each level half as large as the one before it.
    """

    def __init__(self, levels: list[dict]):
        self.levels = levels

    @staticmethod
    def _bits(key: Column, level: int, size: int, hashes: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(hashes)]

    @classmethod
    def _level(cls, keys: DataFrame, number: int, count: int, errors: float) -> dict:
        """The filter over ``count`` keys: its set bits as 32-bit words."""
        size = max(64, math.ceil(-count * math.log(errors) / math.log(2) ** 2))
        hashes = max(1, round(-math.log2(errors)))
        bits = keys.select(F.explode(F.array(*cls._bits(F.col("key"), number, size, hashes))).alias("bit"))
        words = (bits.groupBy((F.col("bit") / 32).cast("int").alias("word"))
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 32).cast("int"))).alias("bits")))
        filled = [0] * (size // 32 + 1)
        for row in words.collect():
            filled[row["word"]] = row["bits"]
        return {"size": size, "hashes": hashes, "words": filled}

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, scratch: Scratch, name: str) -> BloomCascade:
        """``listed`` and ``universe`` have one column ``key``; listed keys outside the
        universe are never asked for and are left out."""
        universe = scratch.write(f"{name}-universe", universe.where("key is not null").distinct())
        members = scratch.write(f"{name}-listed", universe.join(listed.distinct(), "key", "left_semi"))
        others = universe.join(listed, "key", "left_anti")
        cascade, inside, outside = cls([]), members, others
        total, count = universe.count(), members.count()
        errors = min(0.5, max(1e-6, count / max(total - count, 1)))
        while count:
            number = len(cascade.levels)
            cascade.levels.append(cls._level(inside, number, count, errors))
            wrong = scratch.write(f"{name}-{number}", outside.where(cascade._passes(F.col("key"), number)))
            inside, outside, count, errors = wrong, inside, wrong.count(), 0.5
        return cascade

    def _passes(self, key: Column, number: int) -> Column:
        """Whether the filter of one level takes the key for one of its own."""
        level = self.levels[number]
        words = F.from_json(F.lit(json.dumps(level["words"])), "array<bigint>")
        passed = F.lit(True)
        for bit in self._bits(key, number, level["size"], level["hashes"]):
            word = F.element_at(words, (bit / 32).cast("int") + 1)
            passed = passed & (F.call_function("shiftright", word, (bit % 32).cast("int")).bitwiseAND(F.lit(1)) == 1)
        return passed

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first filter that rejects it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for number in reversed(range(len(self.levels))):
            answer = F.when(self._passes(key, number), answer).otherwise(F.lit(number % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page by its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block), and fits in memory. A
    rule covers its host and all subdomains where the url's path starts with the rule's; the
    longest one decides. A url that no rule covers is on no list: its rule is null and it is
    allowed. Null urls and urls without ``://`` have an empty host and path.
    """
    spark = pages.sparkSession
    host, path = url_parts("url")
    pages = pages.withColumn("host", host).withColumn("path", path)
    known = (rules.where("host <> ''")
             .select(F.concat("host", "path").alias("key"), "verdict",
                     F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")))
    shapes = [tuple(row) for row in known.select("labels", "length").distinct().orderBy("labels", "length").collect()]
    keys = candidate_rules(F.col("host"), F.col("path"), shapes)
    universe = scratch.write("url-keys", pages.select(F.explode(keys).alias("key")).where("key is not null").distinct())
    allowed = BloomCascade.build(known.where(F.col("verdict") == ALLOW).select("key"), universe, scratch, "allowed")
    blocked = BloomCascade.build(known.where(F.col("verdict") == BLOCK).select("key"), universe, scratch, "blocked")
    return (pages.withColumn("_rule", F.array_max(F.transform(keys, lambda key: F.when(
                allowed.contains(key) | blocked.contains(key),
                F.struct(F.length(key).alias("length"), key.alias("key"), blocked.contains(key).alias("block"))))))
            .withColumn("rule", F.col("_rule.key"))
            .withColumn("verdict", F.when(F.col("_rule.block"), BLOCK).otherwise(ALLOW))
            .drop("_rule"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule list of (host, path, verdict) as a table."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")
