"""Events rebuilt from stored results carry the figures of their stage."""

from __future__ import annotations

import datetime as dt
import json

from netledger.operators import events

T = [dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc) for hour in range(6)]
RUN = "tenant_ref string, zone_ref string, run_id string"


def test_payloads_of_derived_events(spark):
    def of_run(*runs, **more):
        rows = [("t", "z", run, *more.values()) for run in runs]
        return spark.createDataFrame(rows, RUN + "".join(f", {name} string" for name in more))

    runs = spark.createDataFrame([("t", "z", "done", "partial", T[0], T[5], 7), ("t", "z", "open", "running", T[0], None, 2)],
                                 RUN + ", status string, started_at timestamp, ended_at timestamp, target_count int")
    target = "array<struct<type:string,value:string>>"
    dispatches = spark.createDataFrame(
        [("t", "z", "done", "s1", 1, T[1], 1, [("ip", "a")]), ("t", "z", "done", "s1", 2, T[2], 2, [("ip", "a"), ("ip", "b")]),
         ("t", "z", "done", "s2", 3, T[1], 1, []), ("t", "z", "open", "s1", 4, T[1], 1, None), ("t", "z", "unknown", "s1", 5, T[1], 1, [])],
        f"{RUN}, shard_id string, dispatch_id long, dispatched_at timestamp, attempt int, targets {target}")
    files = spark.createDataFrame([("t", "z", "done", "s1", T[4], "u2"), ("t", "z", "done", "s1", T[3], "u1")],
                                  f"{RUN}, shard_id string, delivered_at timestamp, payload_uri string")
    resolved = of_run("done", asset_id="a", origin="scan").unionByName(of_run("done", "done", asset_id="b", origin="scan"))
    rows = events.derive_stage_events(
        runs, of_run("done", manifest_uri="m"), events.shard_results(dispatches, files, runs), of_run("done", "done"),
        of_run("done"), resolved, of_run("done", "done", "done"), of_run("done")).collect()
    found = {(r["run_id"], r["event_type"], r["shard_id"]): json.loads(r["payload"]) for r in rows}
    assert len(found) == len(rows) == len({r["event_id"] for r in rows}) == 14
    assert found["done", "shard.started", "s1"] == {"shard_id": "s1", "target_count": 2}
    assert found["done", "shard.started", "s2"]["target_count"] == 7 and found["open", "shard.started", "s1"]["target_count"] == 2
    assert found["done", "shard.completed", "s1"] == {"shard_id": "s1", "status": "partial", "raw_artifact_uris": ["u1", "u2"]}
    assert found["done", "shard.completed", "s2"]["raw_artifact_uris"] == []
    assert found["done", "normalize.completed", None] == {"parsed_count": 2, "invalid_count": 1}
    assert found["done", "dedup.completed", None] == {"assets_upserted": 2, "collisions": 3}
    assert found["open", "dedup.completed", None] == {"assets_upserted": 0, "collisions": 0}
    assert not {("open", "run.completed", None), ("open", "shard.completed", "s1")} & found.keys()
