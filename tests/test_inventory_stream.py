"""The incremental update equals merging everything at once, however the input arrives."""

from __future__ import annotations

from pyspark.sql import functions as F

from netledger.operators import merge
from netledger.plans import jobs, pipeline
from netledger.plans.backfill import comparable
from netledger.plans.inventory import Inventory
from netledger.sources.store import TableStore
from netledger.sources.tables import TABLE_SCHEMAS, table_path
from netledger.streaming.inventory_stream import InventoryUpdater, LandedInventory

PART_OF = {"scan_runs": "delivery_id", "scan_payloads": "artifact_seq", "source_records": "record_id"}


def _same(a, b):
    a, b = comparable(a), comparable(b.select(*a.columns))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_three_deliveries_with_a_restart_equal_one_merge(spark, data_root, tmp_path):
    source, grown, root = f"{data_root}/sf0.001", str(tmp_path / "tables"), str(tmp_path / "store")
    shards = spark.read.schema(TABLE_SCHEMAS["scan_shards"]).parquet(table_path(source, "scan_shards"))
    shards.write.parquet(table_path(grown, "scan_shards"))
    for part in range(3):
        for name, key in PART_OF.items():
            rows = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source, name))
            rows.filter(F.abs(F.hash(key)) % 3 == part).coalesce(1).write.mode("append").parquet(
                table_path(grown, name))
        updater = InventoryUpdater(spark, grown, TableStore(spark, root))
        if part == 1:  # stopped after landing: the next updater merges what this one took in
            updater.land()
        else:
            updater.update()

    assert spark.read.parquet(table_path(grown, "scan_runs")).filter("status = 'running'").count() > 0
    inv = Inventory(spark, grown)
    until = LandedInventory(spark, grown, updater.landed, updater.store).completed_until
    as_of = F.timestamp_micros(F.lit(until))
    expected = merge.asset_summary(inv.merged(as_of))
    assert expected.count() > 0
    _same(expected, updater.assets())
    history = pipeline.history_rows(inv)
    _same(history, updater.table("history"))
    _same(pipeline.changes_of_history(history), updater.table("changes"))
    _same(jobs.quarantine_rows(inv).drop("record_json"), updater.table("quarantine"))
