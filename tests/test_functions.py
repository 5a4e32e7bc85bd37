"""Stable ids, fingerprints and text cleaning agree with plain Python computations."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netledger.functions.text import ustrip
from netledger.operators.history import change_id_of
from netledger.operators.identity import asset_id_of
from netledger.operators.manifests import targets_hash_of


def _py_hash(*parts: str) -> str:
    return hashlib.sha256("".join(p + "\n" for p in parts).encode()).hexdigest()[:32]


def test_change_id_example(spark):
    df = spark.createDataFrame(
        [("default", "default", "365c282bc2936da9ae55043a766e11fc", "run-0000", dt.datetime(2024, 1, 4))],
        "t string, z string, a string, r string, at timestamp")
    got = df.select(change_id_of(F.col("t"), F.col("z"), F.col("a"), F.col("r"), F.col("at"))).first()[0]
    assert got == "46279971afc82fcc0808f8a8abc080bc"


def test_asset_id_matches_python(spark):
    rows = [("acme", "dc1", "mac_address", "aa:bb:cc:dd:ee:ff"), ("acme", "dc1", "ip_address", "10.0.0.1"),
            ("acme", "dc2", "hostname", "web-01.example"), ("t", "z", "hostname", "naïve-host")]
    df = spark.createDataFrame(rows, "t string, z string, c string, v string")
    got = [r[0] for r in df.select(asset_id_of(F.col("t"), F.col("z"), F.col("c"), F.col("v"))).collect()]
    prefix = {"mac_address": "mac", "ip_address": "ip", "hostname": "host"}
    assert got == [_py_hash(t, z, f"{prefix[c]}:{v}") for t, z, c, v in rows]


def test_asset_id_null_when_part_missing(spark):
    df = spark.createDataFrame([("t", None, "ip_address", "10.0.0.1")], "t string, z string, c string, v string")
    assert df.select(asset_id_of(F.col("t"), F.col("z"), F.col("c"), F.col("v"))).first()[0] is None


def _py_targets_hash(targets):
    texts = sorted(json.dumps({k: v for k, v in t.items() if v is not None}, sort_keys=True, separators=(",", ":"),
                              ensure_ascii=False) for t in targets)
    return hashlib.sha256("\n".join(texts).encode()).hexdigest()


def test_targets_hash_is_order_independent_and_matches_python(spark):
    targets = [
        {"type": "cidr", "value": "10.0.0.0/24", "labels": {"site": "lab", "env": "prod"}},
        {"type": "hostname", "value": "db-ü.example", "labels": None},
        {"type": "ip", "value": "10.0.0.7", "labels": {}},
        {"type": "ip", "value": "10.0.0.7", "labels": {}},
    ]
    schema = "targets array<struct<type:string, value:string, labels:map<string,string>>>"
    df = spark.createDataFrame([(targets,), (list(reversed(targets)),)], schema)
    got = [r[0] for r in df.select(targets_hash_of(F.col("targets"))).collect()]
    assert got[0] == got[1] == _py_targets_hash(targets)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t\n  \x1c\x1fab-é")), max_size=8), min_size=1,
                max_size=10))
def test_ustrip_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(ustrip(F.col("v"))).collect()]
    assert got == [v.strip() for v in values]
