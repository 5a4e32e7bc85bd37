"""Exposure and inventory totals on small built inputs."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows
from netledger.operators import reports
from netledger.operators.observations import SERVICE_TYPE
from netledger.plans import jobs

T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


def _svc(proto, port, state):
    return (proto, port, state, None, None, None, [])


def test_exposure_uses_latest_state_of_active_assets(spark):
    rows = [
        ("t", "z", "A", "a-1", T1, [_svc("tcp", 22, "open"), _svc("tcp", 80, "open")]),
        ("t", "z", "A", "a-2", T2, [_svc("tcp", 22, "closed")]),
        ("t", "z", "B", "b-1", T1, [_svc("tcp", 443, "open|filtered"), _svc("tcp", 80, "open")]),
        ("t", "z", "C", "c-1", T1, [_svc("tcp", 80, "open")]),
        ("t", "z", "D", "d-a", T1, [_svc("tcp", 8080, "open")]),
        ("t", "z", "D", "d-b", T1, [_svc("tcp", 8080, "closed")]),
        ("t", "z2", "E", "e-1", T1, [_svc("udp", 161, "open"), _svc("udp", 161, "closed")]),
    ]
    resolved = spark.createDataFrame(rows, "tenant_ref string, zone_ref string, asset_id string, "
                                           f"observation_id string, observed_at timestamp, services {SERVICE_TYPE}")
    lifecycle = spark.createDataFrame(
        [("t", "z", "A", True), ("t", "z", "B", True), ("t", "z", "C", False), ("t", "z", "D", True),
         ("t", "z2", "E", True)],
        "tenant_ref string, zone_ref string, asset_id string, active boolean")
    got = sorted(tuple(r) for r in reports.exposure_surface(resolved, lifecycle).collect())
    assert got == [("t", "z", "tcp", 80, 2)]


def test_inventory_totals_levels(spark):
    assets = spark.createDataFrame(
        [("t1", "z1", "a", True), ("t1", "z1", "b", False), ("t1", "z2", "c", True), ("t2", "z1", "d", True)],
        "tenant_ref string, zone_ref string, asset_id string, active boolean")
    got = {(r.level, r.tenant_ref, r.zone_ref): (r.assets, r.active, r.inactive)
           for r in reports.inventory_totals(assets).collect()}
    assert got == {
        (2, "t1", "z1"): (2, 1, 1), (2, "t1", "z2"): (1, 1, 0), (2, "t2", "z1"): (1, 1, 0),
        (1, "t1", None): (3, 2, 1), (1, "t2", None): (1, 1, 0),
        (0, None, None): (4, 3, 1),
    }


def test_trend_equals_a_count_at_each_days_end(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert assert_same_rows(jobs.inventory_trend(spark, tables), reports.INVENTORY_TREND_SQL, tables) > 20


def test_configuration_database_against_scans(spark):
    rows = [("both", "cmdb", "feed", "c1", T1, ["10.0.0.1", "10.0.0.2"]), ("both", "cmdb", "feed", "c2", T2, ["10.0.0.3", "10.0.0.1"]),
            ("both", "network_scanner", "scan", "s1", T1, ["10.0.0.1", "10.0.0.1", None]),
            ("same", "cmdb", "feed", "c3", T1, ["b", "a"]), ("same", "network_scanner", "scan", "s2", T2, ["a", "b", "a"]),
            ("listed", "cmdb", "feed", "c4", T1, ["a"]), ("found", "network_scanner", "scan", "s3", T1, ["a"]),
            ("cloud", "cloud_api", "feed", "x", T1, ["a"])]
    seen = spark.createDataFrame([("t", "z", *r[:5], [(ip, None) for ip in r[5]]) for r in rows],
                                 "tenant_ref string, zone_ref string, asset_id string, source_kind string, origin string, "
                                 "observation_id string, observed_at timestamp, addresses array<struct<ip:string,mac:string>>")
    found = {r["asset_id"]: tuple(r)[3:] for r in reports.reconcile_cmdb(seen.unionByName(seen)).collect()}
    assert found == {"both": ("differs", ["10.0.0.3"], [], T2, T1), "same": ("agrees", [], [], T1, T2),
                     "listed": ("unseen", ["a"], [], T1, None), "found": ("unregistered", [], ["a"], None, T1)}
