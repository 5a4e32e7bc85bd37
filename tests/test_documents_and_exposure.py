"""Asset documents stay small, manifests hash over spaced JSON, and exposure is followed by day."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from netledger.functions.jsonfmt import spaced_json
from netledger.operators import history, merge, reports
from netledger.operators.observations import ADDRESS_TYPE, SERVICE_TYPE

SIGHTING = ("tenant_ref string, zone_ref string, asset_id string, observation_id string, run_id string, "
            "shard_id string, raw_uri string, observed_at timestamp, source_kind string, names array<string>, "
            f"addresses {ADDRESS_TYPE}, services {SERVICE_TYPE}, labels map<string,string>, os_name string, "
            "os_accuracy int")


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _sighting(asset: str, number: int, when: str, *ports: tuple[int, str]) -> tuple:
    services = [("tcp", port, state, None, None, None, []) for port, state in ports]
    return ("t", "z", asset, f"observation-{number:06}", "run-00001", "shard-0", "file", _at(when), "network_scanner",
            ["host"], [("10.0.0.1", None)], services, None, None, None)


def test_many_sightings_give_a_small_valid_document_and_full_evidence(spark):
    one = spark.createDataFrame([_sighting("asset-0001", 0, "2024-01-01", (22, "open"))], SIGHTING)
    many = (one.crossJoin(spark.range(100_000))
            .withColumn("observation_id", F.format_string("observation-%06d", "id"))
            .withColumn("observed_at", F.timestamp_seconds(F.unix_seconds("observed_at") + F.col("id"))).drop("id"))
    parts = merge.merged_parts(many, F.lit(_at("2024-01-10")))
    assert parts["evidence"].count() == 100_000
    doc = merge.export_asset_documents(merge.assemble_assets(parts)).withColumn(
        "errors", history.asset_document_errors(F.col("asset_json"), F.col("asset_id"), F.col("tenant_ref"),
                                                F.col("zone_ref"))).first()
    assert doc["errors"] == []
    assert [e["observation_id"] for e in json.loads(doc["asset_json"])["evidence"]] == ["observation-099999"]


def test_spaced_json_equals_the_usual_text(spark):
    value = {"a,b": ["x:y", 1, -2.5, None, True, [], {}], "c": {"d": 'q",:"\\', "e": [[1, 2], "ü, :"]}, "f": ""}
    compact = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    row = spark.createDataFrame([(compact,)], "t string").select(spaced_json(F.col("t"))).first()
    assert row[0] == json.dumps(value, ensure_ascii=False)


def test_exposure_opens_closes_and_expires(spark):
    rows = [_sighting("a", 1, "2024-01-01T10:00", (22, "open"), (80, "open")),
            _sighting("a", 2, "2024-01-03T10:00", (80, "closed")),
            _sighting("a", 3, "2024-01-03T11:00", (80, "open")),     # undone within the day
            _sighting("a", 4, "2024-01-05T10:00", (80, "closed")),
            _sighting("b", 5, "2024-01-03T10:00", (22, "open")),
            _sighting("a", 6, "2024-03-01T10:00")]                   # silent for over 30 days before
    changes = reports.exposure_changes(spark.createDataFrame(rows, SIGHTING), F.lit(_at("2024-03-02T09:00")))
    found = {(str(r["day"]), r["port"], r["opened"], r["closed"], r["exposed"]) for r in changes.collect()}
    assert found == {("2024-01-01", 22, 1, 0, 1), ("2024-01-01", 80, 1, 0, 1), ("2024-01-03", 22, 1, 0, 2),
                     ("2024-01-05", 80, 0, 1, 0), ("2024-02-02", 22, 0, 1, 1), ("2024-02-04", 22, 0, 1, 0),
                     ("2024-03-01", 22, 1, 0, 1)}


def test_exposure_changes_add_up_to_the_current_surface(spark, data_root):
    from netledger.plans.inventory import Inventory
    inv = Inventory(spark, f"{data_root}/sf0.001")
    as_of = inv.as_of_column()
    resolved = inv.resolved_as_of(as_of)
    key = ["tenant_ref", "zone_ref", "protocol", "port"]
    total = (reports.exposure_changes(resolved, as_of).groupBy(*key)
             .agg(F.sum(F.col("opened") - F.col("closed")).alias("assets")).filter("assets <> 0"))
    surface = reports.exposure_surface(resolved, merge.asset_lifecycle(resolved, as_of))
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, surface.collect())) != []
