"""The inventory through time: versions equal merges, diffs lead from one to the next, and runs
match against what earlier runs left. Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from netledger.operators import identity, merge
from netledger.plans import jobs, timeline as plans
from netledger.plans.inventory import Inventory
from netledger.session import Scratch, checkpoint_root, new_store_path
from netledger.sources.store import TableStore

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
OBSERVATION = ("tenant_ref string, zone_ref string, observation_id string, run_id string, shard_id string, observed_at timestamp, "
               "source_kind string, names array<string>, addresses array<struct<ip:string, mac:string>>, services "
               "array<struct<protocol:string,port:int,state:string,service_name:string,product:string,version:string,cpe:array<string>>>, "
               "labels map<string,string>, os_name string, os_accuracy int, raw_uri string, origin string")


def runs_at(spark, **days):
    rows = [("t", "z", run, START + dt.timedelta(days=day), None) for run, day in days.items()]
    return spark.createDataFrame(rows, "tenant_ref string, zone_ref string, run_id string, started_at timestamp, ended_at timestamp")


def sightings(spark, *rows):
    """Observations (id, run or None for a feed, day, ip, mac, name) with their hashed asset ids."""
    full = [("t", "z", oid, run, None, START + dt.timedelta(days=day), "network_scanner" if run else "cmdb", [name] if name else [],
             [(ip, mac)], [("tcp", 22, "open", None, None, None, [])], None if run else {"seen/by": oid}, None, None,
             "file:///x" if run else None, "scan" if run else "feed") for oid, run, day, ip, mac, name in rows]
    return identity.with_asset_ids(spark.createDataFrame(full, OBSERVATION))


@pytest.fixture(scope="module")
def history(spark, small_dir):
    inv = Inventory(spark, small_dir)
    store = TableStore(spark, new_store_path(spark, "history-test"))
    return inv, store, plans.build_history(inv, store)


def test_contents_at_a_time_equal_the_documents_of_that_time(spark, small_dir, history):
    inv, _, versions = history
    moment = jobs.median_run_start(inv)
    t = F.lit(moment.replace(tzinfo=dt.timezone.utc))
    then = versions.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    expected = {(r["tenant_ref"], r["zone_ref"], r["asset_id"]): r for r in then.collect()}
    found = jobs.asset_documents_as_of(spark, small_dir, moment).collect()
    assert len(found) == len(expected) > 100
    for row in found:
        version = expected[tuple(row)[:3]]
        document = json.loads(version["document"])
        assert all(row[c] == version[c] for c in ("run_id", "valid_from", "first_seen", "last_seen", "active"))
        assert [n["value"] for n in row["names"]] == [n["value"] for n in document["identity"]["names"]]
        assert [(a["ip"], a["mac"]) for a in row["addresses"]] == [(a["ip"], a.get("mac")) for a in document["identity"]["addresses"]]
        assert [(s["port"], s["states"]) for s in row["services"]] == [(s["port"], s["states"]) for s in document["services"]]
        assert {x["key"]: x["value"] for x in row["labels"]} == document["labels"]
        assert row["os_name"] == document["attributes"].get("os", {}).get("name")
        assert {(e["run_id"], e["observation_id"]) for e in document["evidence"]} <= {
            (e["run_id"], e["observation_id"]) for e in row["evidence"]}


def test_change_log_leaves_no_second_copy_on_disk(spark, history):
    _, store, versions = history
    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def copies():
        return {*root.glob("netledger/scratch-*/changes")}

    before = copies()
    assert root.is_dir() and plans.log_changes(versions, store).count() > 0
    assert copies() == before


def test_history_by_scope_is_read_from_the_store_alone(spark):
    seen = sightings(spark, ("obs-0001", "run-0001", 1, "10.0.0.1", "02:00:00:00:00:01", "a"))
    inv = SimpleNamespace(runs=runs_at(spark, **{"run-0001": 1}), resolved=seen)
    store = TableStore(spark, new_store_path(spark, "by_scope"))
    versions = plans.build_history(inv, store, by_scope=True)
    changes = plans.log_changes(versions, store, by_scope=True)
    assert versions.count() == changes.count() == 1
    assert all(Path(store.root).name in file for rows in (versions, changes) for file in rows.inputFiles())


def test_runs_match_what_earlier_runs_left(spark):
    seen = sightings(
        spark, ("a1", "r1", 0, "10.0.0.1", None, "web"), ("a2", "r1", 0, "10.0.0.2", None, "web"),
        ("new-mac", "r2", 1, "10.0.0.1", "aa:aa:aa:aa:aa:aa", None), ("by-name", "r2", 1, "10.0.0.9", None, "web"),
        ("moved", "r3", 2, "10.0.0.7", "aa:aa:aa:aa:aa:aa", "web"), ("feed", None, 1.5, "10.0.0.8", None, None),
        ("late", None, 9, "10.0.0.7", None, None))
    inv = SimpleNamespace(runs=runs_at(spark, r1=0, r2=1, r3=2), resolved=seen)
    ids = {r["observation_id"]: r["asset_id"] for r in seen.collect()}
    rows = {r["observation_id"]: tuple(r)[4:] + (r["run_id"],)
            for r in plans.resolve_in_order(inv, TableStore(spark, new_store_path(spark, "waves"))).collect()}
    split = [tuple(r)[2:] for r in plans.split_assets(inv, TableStore(spark, new_store_path(spark, "split"))).collect()]
    assert split == [(ids["a1"], sorted({ids["a1"], ids["new-mac"], ids["late"]}), ["ip_address", "mac_address"], 4)]
    empty = SimpleNamespace(runs=inv.runs, resolved=seen.limit(0))
    assert plans.split_assets(empty, TableStore(spark, new_store_path(spark, "split"))).count() == 0
    assert rows == {
        "a1": ("new", None, ids["a1"], "r1"), "a2": ("new", None, ids["a2"], "r1"),
        "new-mac": ("matched", "ip_address", ids["a1"], "r2"), "by-name": ("collision", "hostname", None, "r2"),
        "moved": ("matched", "mac_address", ids["a1"], "r3"), "feed": ("new", None, ids["feed"], "r3"),
        "late": ("matched", "ip_address", ids["a1"], None)}


def test_matching_many_runs_takes_few_passes(spark, monkeypatch):
    written = []
    write = Scratch.write
    monkeypatch.setattr(Scratch, "write", lambda self, name, df: written.append(name) or write(self, name, df))
    # Made-up devices keep their address while their names change; a shared name meets several of them.
    rows = [("t", "z", wave, [("ip_address", f"10.0.0.{device}"), ("hostname", f"h{device}-{wave}" if wave % 3 else "shared")],
             f"{device}-{wave}") for wave in range(1, 41) for device in range(3)]
    rows.append(("t", "z", 41, [("hostname", "shared")], "last"))
    key = "array<struct<key_class:string,key_value:string>>"
    seen = spark.createDataFrame(rows, f"tenant_ref string, zone_ref string, wave int, keys {key}, hashed_id string")
    found = {r["hashed_id"]: (r["outcome"], r["matched_class"], r["asset_id"]) for r in plans.match_waves(seen).collect()}
    owners = {}  # one wave after the other
    for wave in range(1, 42):
        gained = []
        for *_, own, keys, hashed in [r for r in rows if r[2] == wave]:
            hits = [(c, set().union(*(owners.get(k, set()) for k in keys if k[0] == c))) for c in ("mac_address", "ip_address", "hostname")]
            kind, assets = next(((c, a) for c, a in hits if a), (None, {hashed}))
            asset = min(assets) if len(assets) == 1 else None
            assert found[hashed] == ("new" if kind is None else "matched" if asset else "collision", kind, asset)
            gained += [(k, asset) for k in keys if asset]
        for k, asset in gained:
            owners.setdefault(k, set()).add(asset)
    assert found["last"][0] == "collision" and len([n for n in written if n.startswith("pass")]) < 10


def test_records_trace_to_the_bytes_they_came_from(spark, small_dir):
    rows = jobs.trace_records_to_source(spark, small_dir).collect()
    inv = Inventory(spark, small_dir)
    files = {r[0]: hashlib.sha256(r[1]).hexdigest() for r in inv.table("scan_payloads").select("artifact_seq", "content").collect()}
    feeds = {r[0]: hashlib.sha256(r[1].encode()).hexdigest() for r in inv.table("source_records").select("record_id", "body").collect()}
    assert {r["record_kind"] for r in rows} == {"asset", "change", "quarantine"}
    for r in rows:
        assert (r["artifact_seq"] is None) != (r["source_record_id"] is None)
        assert r["content_hash"] == (files.get(r["artifact_seq"]) or feeds.get(r["source_record_id"]))
        assert (r["run_id"] is None) == (r["run_registered"] is None) == (r["artifact_seq"] is None)


def test_summary_adds_up_the_published_tables(spark):
    scope, z = "tenant_ref string, zone_ref string, ", ("t", "z")
    tables = {
        "inventory_totals": spark.createDataFrame([(2, *z, 3, 2), (1, "t", None, 3, 2)], f"level int, {scope}assets long, active long"),
        "exposure_surface": spark.createDataFrame([(*z, 2), (*z, 1)], f"{scope}assets long"),
        "changes_over_time": spark.createDataFrame([(*z, 4), ("t", "only-changes", 5)], f"{scope}events long"),
        "scan_coverage": spark.createDataFrame([(*z, 4, 1), (*z, 4, 1), (*z, None, None), ("t", "unread", None, None)],
                                               f"{scope}declared long, seen long"),
        "error_summary": spark.createDataFrame([(*z, 7)], f"{scope}records long")}
    assert {tuple(r) for r in plans.summarize_reports(tables).collect()} == {
        (*z, 3, 2, 2, 3, 4, 8, 2, 0.25, 7), ("t", "only-changes", 0, 0, 0, 0, 5, 0, 0, None, 0), ("t", "unread", *[0] * 7, None, 0)}
