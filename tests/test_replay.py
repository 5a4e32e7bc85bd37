"""The audit reports every difference between replayed and stored observations, and nothing else."""

from __future__ import annotations

import datetime as dt

from netledger.plans.backfill import compare_rows

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("tenant_ref string, zone_ref string, run_id string, observation_id string, observed_at timestamp, names array<string>, "
          "addresses array<struct<ip:string,mac:string>>, services array<struct<port:int,product:string,version:string>>")


def row(run, observation, second=0, name="a", mac=None, service=(22, None, "x")):
    return ("t", "z", run, observation, AT + dt.timedelta(seconds=second), [name], [("10.0.0.1", mac)], [service])


def test_tables_are_compared_as_multisets(spark):
    schema = "a string, m map<string,int>"
    first = spark.createDataFrame([("x", {"k": 1, "l": 2}), ("x", {"k": 1, "l": 2}), (None, None)], schema)
    second = spark.createDataFrame([("x", {"l": 2, "k": 1}), (None, None), (None, None), ("y", None)], schema)
    assert [tuple(r) for r in compare_rows("t", first, second).collect()] == [("t", 3, 4, 3)]
    assert [tuple(r) for r in compare_rows("t", first.limit(0), second.limit(0)).collect()] == [("t", 0, 0, 0)]
