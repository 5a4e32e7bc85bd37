"""Merge winners, target ranges, coverage, freshness, software and address holders on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from netledger.operators import history, manifests, merge, reports
from netledger.operators.observations import ADDRESS_TYPE, SERVICE_TYPE
from netledger.sources.tables import TARGET

SCOPED = "tenant_ref string, zone_ref string, "
SIGHTING = (SCOPED + "asset_id string, observation_id string, observed_at timestamp, source_kind string, "
            f"services {SERVICE_TYPE}, labels map<string,string>, os_name string, os_accuracy int")


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def _sighting(asset, number, when, source="network_scanner", services=(), labels=None, os=(None, None)):
    return ("t", "z", asset, f"o-{number}", _at(when), source, list(services), labels, *os)


def test_labels_and_os_winners(spark):
    seen = spark.createDataFrame([
        _sighting("a", 1, "2024-01-01", "cmdb", labels={"owner": " ops ", "site": " "}, os=("Linux", 90)),
        _sighting("a", 2, "2024-01-05", "manual", labels={"owner": "me", "site": "x"}, os=("BSD", 90)),
        _sighting("a", 3, "2024-01-05", "manual", labels={"site": "y"}, os=("Windows", 80)),
        _sighting("a", 4, "2024-01-06", "edr", os=("Other", None)),
        _sighting("b", 5, "2024-01-06", "edr", os=(None, 100)),
    ], SIGHTING)
    labels = merge.merge_labels(seen).select("asset_id", "label_key", "label_value", "source_kind", "observation_id")
    assert _rows(labels) == [("a", "owner", "ops", "cmdb", "o-1"), ("a", "site", "y", "manual", "o-3")]
    assert _rows(merge.merge_os(seen).select("asset_id", "os_name", "confidence")) == [("a", "BSD", 0.9)]


def test_assets_stay_active_for_exactly_thirty_days(spark):
    seen = spark.createDataFrame([_sighting("on", 1, "2024-01-01"), _sighting("off", 2, "2023-12-31T23:59:59.999999")],
                                 SIGHTING)
    life = merge.asset_lifecycle(seen, F.lit(_at("2024-01-31"))).select("asset_id", "active", "days_since_seen")
    assert _rows(life) == [("off", False, 30), ("on", True, 30)]


def _ranges(spark, *runs):
    """Targets of runs given as (run_id, [(type, value)])."""
    rows = [("t", "z", run, ([(kind, value, None) for kind, value in targets],), None) for run, targets in runs]
    winners = spark.createDataFrame(rows, SCOPED + f"run_id string, target_set struct<targets:array<{TARGET}>>, "
                                    f"sharding struct<shards:array<struct<shard_id:string, targets:array<{TARGET}>>>>")
    return winners, manifests.expand_target_ranges(winners)


def test_target_ranges_and_coverage(spark):
    _, ranges = _ranges(spark, ("r", [("cidr", "10.0.0.5/30"), ("ip_range", "10.0.255.255-10.1.0.1"), ("ip", "10.0.0.6"),
                                      ("hostname", " Web "), ("cidr", "10.0.0.0/33"), ("ip_range", "10.0.0.2-10.0.0.1"),
                                      ("ip", "fe80::1")]))
    low = 10 << 24
    assert _rows(ranges.select("position", "first_ip", "last_ip", "size", "error")) == [
        (0, low + 4, low + 7, 4, None), (1, low + 65535, low + 65537, 3, None), (2, low + 6, low + 6, 1, None),
        (3, None, None, None, None), (4, None, None, None, "TARGET_PARSE_ERROR"),
        (5, None, None, None, "TARGET_PARSE_ERROR"), (6, None, None, None, None)]
    seen = spark.createDataFrame([("t", "z", "r", [("10.0.0.4", None), ("10.0.0.7", None), ("10.1.0.1", None)], ["web"]),
                                  ("t", "z", "r", [("10.0.0.4", None), ("10.0.255.255", None)], []),
                                  ("t", "z", "other", [("10.0.0.6", None)], [])],
                                 SCOPED + f"run_id string, addresses {ADDRESS_TYPE}, names array<string>")
    coverage = reports.scan_coverage(ranges, seen).select("position", "declared", "seen", "ratio")
    assert _rows(coverage) == [(0, 4, 2, 0.5), (1, 3, 2, 2 / 3), (2, 1, 0, 0.0), (3, 1, 1, 1.0), (4, None, None, None),
                               (5, None, None, None), (6, None, None, None)]


def test_shards_may_only_ask_for_listed_targets(spark):
    winners, _ = _ranges(spark, ("r", [("cidr", "10.0.0.0/24")]))
    shards = spark.createDataFrame([
        (1, "r", "t", "z", "s1", [("cidr", "10.0.0.0/24", None)]),
        (2, "r", "t", "z", "s2", [("cidr", "10.0.0.0/24", None), ("ip", "10.0.0.1", None)]),
        (3, "r", "t", "z", "s3", []),
        (4, "unknown", "t", "z", "s4", [("ip", "10.0.0.1", None)]),
    ], f"dispatch_id bigint, run_id string, tenant_ref string, zone_ref string, shard_id string, targets array<{TARGET}>")
    found = manifests.out_of_scope_shard_targets(shards, winners).select("dispatch_id", "position", "target_value")
    assert _rows(found) == [(2, 1, "10.0.0.1"), (4, 0, "10.0.0.1")]


def test_stale_targets_and_newest_run(spark):
    _, ranges = _ranges(spark,
                        ("old", [("cidr", "10.0.0.0/24"), ("ip", "10.9.0.1"), ("hostname", "web"), ("ip", "bad-mask")]),
                        ("new", [("cidr", "10.0.0.0/15"), ("cidr", "10.0.0.0/40")]),
                        ("failed", [("ip", "10.9.0.1"), ("ip", "10.1.255.255")]), ("later", [("hostname", "web")]))
    runs = spark.createDataFrame([
        ("t", "z", "old", "succeeded", _at("2024-01-01"), None),
        ("t", "z", "new", "partial", _at("2024-02-01"), _at("2024-02-02")),
        ("t", "z", "failed", "failed", _at("2024-02-03"), None),
        ("t", "z", "later", "succeeded", _at("2024-04-01"), None),
        ("t", "idle", "x", "running", _at("2024-01-01"), None),
    ], SCOPED + "run_id string, status string, started_at timestamp, ended_at timestamp")
    report = reports.run_freshness_report(runs, ranges, F.lit(_at("2024-02-03T00:01"))).withColumns(
        {c: F.date_format(c, "MM-dd") for c in ("newest_run_ts", "last_scanned")})
    assert _rows(report.drop("tenant_ref")) == [
        ("idle", None, None, None, None, None),
        ("z", "02-03", 60, "cidr", "10.0.0.0/40", None),
        ("z", "02-03", 60, "hostname", "web", "01-01"),
        ("z", "02-03", 60, "ip", "10.9.0.1", "01-01"),
        ("z", "02-03", 60, "ip", "bad-mask", "01-01")]


def test_software_of_exposed_ports(spark):
    def port(number, state, product=None, version=None):
        return ("tcp", number, state, None, product, version, [])

    seen = spark.createDataFrame([
        _sighting("a", 1, "2024-01-01", services=[port(80, "open", "nginx", "1.1"), port(81, "open", "nginx", "1.1")]),
        _sighting("a", 2, "2024-01-02", services=[port(80, "open"), port(22, "open")]),
        _sighting("b", 3, "2024-01-01", services=[port(80, "open", "nginx", "1.10"), port(22, "open", "ssh", "9")]),
        _sighting("b", 4, "2024-01-02", services=[port(22, "closed", "ssh", "9"), port(80, "open", "nginx", None)]),
        _sighting("off", 5, "2024-01-02", services=[port(80, "open", "nginx", "1.1")]),
    ], SIGHTING)
    life = spark.createDataFrame([("t", "z", "a", True), ("t", "z", "b", True), ("t", "z", "off", False)],
                                 SCOPED + "asset_id string, active boolean")
    assert _rows(reports.software_footprint(seen, life)) == [("t", "z", "nginx", "1.1", 1, 2), ("t", "z", "nginx", None, 1, 1)]


def test_address_holders_at_the_moment_of_a_sighting(spark):
    def stored(number, asset, run, when, document):
        return (number, "t", "z", asset, run, _at(when), _at(when), _at(when), True, document)

    holds = '{"identity": {"addresses": [{"ip": " 10.0.0.1 "}, {"ip": "10.0.0.1"}]}}'
    snapshots = spark.createDataFrame([
        stored(1, "a", "r1", "2024-01-01", holds), stored(2, "a", "r2", "2024-06-01", '{"identity": {}}'),
        stored(3, "b", "r3", "2024-05-01", holds), stored(4, "c", "r4", "2024-01-01", holds[:-1]),
        stored(5, "d", "r5", "2024-01-01", None),
    ], "snapshot_id bigint, tenant_ref string, zone_ref string, asset_id string, run_id string, valid_from timestamp, "
       "first_seen timestamp, last_seen timestamp, active boolean, asset_json string")
    seen = spark.createDataFrame([
        ("t", "z", "before", "10.0.0.1", _at("2023-12-31")), ("t", "z", "one", "10.0.0.1", _at("2024-04-30")),
        ("t", "z", "both", "10.0.0.1", _at("2024-05-31")), ("t", "z", "both", "10.0.0.1", _at("2024-05-31")),
        ("t", "z", "end", "10.0.0.1", _at("2024-06-01")), ("t2", "z", "elsewhere", "10.0.0.1", _at("2024-05-31")),
    ], SCOPED + "observation_id string, ip string, observed_at timestamp")
    found = history.find_address_holders(seen, history.ordered_versions(snapshots))
    assert _rows(found.select("observation_id", "asset_id", "run_id")) == [
        ("before", None, None), ("both", "a", "r1"), ("both", "b", "r3"), ("elsewhere", None, None), ("end", "b", "r3"),
        ("one", "a", "r1")]
