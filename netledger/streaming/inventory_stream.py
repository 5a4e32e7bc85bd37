"""Keep the inventory current as manifests, scanner files and feed records arrive.

One call of ``InventoryUpdater.update``:

1. lands the new files of scan_runs, scan_payloads and source_records. Each table is a file
   stream with its own checkpoint. Scanner files and feed records are parsed and checked
   once, as they land, whether or not their run is known yet;
2. selects the observations that count now: those of stored artifacts of runs with a
   manifest and the first copy of each feed record, up to the latest end of a completed run;
3. compares them with those merged last time. New ones are folded into the merge state. An
   asset that lost one (an earlier delivery turned up, or a manifest no longer lists the
   shard's targets) is merged anew from what is left;
4. writes merge state, history, changes and quarantine as a new version, and last the row
   that names it.

A stop anywhere is safe: landed batches replace themselves, and a version without that row
is never read. There is no watermark, so late data always counts. The result equals merging
everything at once.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.operators import artifacts as art
from netledger.operators import feeds, identity, manifests, merge, observations, scan_xml
from netledger.operators.merge import ASSET_KEY
from netledger.plans import pipeline
from netledger.plans.inventory import Inventory
from netledger.plans.jobs import quarantine_rows
from netledger.session import ensure_utc, materialize, new_store_path
from netledger.sources.store import TableStore
from netledger.sources.tables import TABLE_SCHEMAS, table_path

PARTS = ["lifecycle", "names", "addresses", "services", "evidence", "labels", "os"]


class LandedInventory(Inventory):
    """The inventory chain over landed tables; its observations are stored in ``version``."""

    def __init__(self, spark: SparkSession, tables_dir: str, landed: TableStore, version: TableStore):
        super().__init__(spark, tables_dir)
        self.landed = landed
        self.version = version

    @cached_property
    def registration(self):
        return manifests.split_registration(self._keep(manifests.validated_winners(self.landed.read("deliveries"))))

    @cached_property
    def artifacts(self) -> DataFrame:
        return self._keep(art.stage_keyed_artifacts(self.landed.read("payload_keys"), self.winners,
                                                    self.out_of_scope))

    @cached_property
    def scan_normalized(self):
        staged = self.artifacts.select("artifact_seq")
        valid, rejects = self.landed.read("scan_observations"), self.landed.read("scan_rejects")
        return (valid.join(staged, "artifact_seq", "left_semi"),
                rejects.join(staged, "artifact_seq", "left_semi").drop("artifact_seq"))

    @cached_property
    def feed_checked(self) -> DataFrame:
        return self.landed.read("feed_records")

    @cached_property
    def keyed(self) -> DataFrame:
        sighting = F.concat_ws(":", "origin", F.coalesce("artifact_seq", "record_id"), "observation_id")
        return self.version.publish(identity.with_asset_ids(self.observations).withColumn("sighting", sighting),
                                    "observations")

    @cached_property
    def completed_until(self) -> int | None:
        """The greatest time of a completed run, in microseconds."""
        done = self.winners.filter(F.col("status").isin(tx.FINAL_RUN_STATUSES))
        return done.agg(F.unix_micros(F.max(manifests.run_ts(done)))).first()[0]


def _time(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _merged_sightings(keyed: DataFrame, until: int | None) -> DataFrame:
    return keyed.filter(F.col("asset_id").isNotNull() & (F.col("observed_at") <= _time(until)))


class InventoryUpdater:
    """Updates the inventory kept in ``store`` from the growing tables in ``tables_dir``.

    Raw tables that grow are folders of Parquet files. ``max_files_per_trigger`` bounds how
    many files one landing batch takes.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, store: TableStore,
                 max_files_per_trigger: int | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = store
        self.landed = TableStore(spark, store.path("landed"))
        self.max_files_per_trigger = max_files_per_trigger

    # Landing

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        self.landed.write_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table, ["batch_id"])

    def _land_deliveries(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, "deliveries", batch_id)

    def _land_payloads(self, batch: DataFrame, batch_id: int) -> None:
        hosts = materialize(scan_xml.parse_hosts(art.with_artifact_keys(batch)))
        valid, rejects = observations.normalize_scan_hosts(hosts)
        files = hosts.filter(F.coalesce("host_index", F.lit(0)) == 0)
        self._write(valid, "scan_observations", batch_id)
        self._write(rejects.withColumn("artifact_seq", F.get_json_object("record_json", "$.artifact_seq")
                                       .cast("bigint")), "scan_rejects", batch_id)
        self._write(files.drop("host_index", "host", "observation_id", "readable"), "payload_keys", batch_id)

    def _land_records(self, batch: DataFrame, batch_id: int) -> None:
        self._write(feeds.check_records(batch), "feed_records", batch_id)

    def land(self) -> None:
        """Take in every file that is new since the last call, then stop."""
        for name, keep in [("scan_runs", self._land_deliveries), ("scan_payloads", self._land_payloads),
                           ("source_records", self._land_records)]:
            reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
            if self.max_files_per_trigger is not None:
                reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
            # The file source watches folders or globs; a table of one file is matched by a glob.
            query = (reader.parquet(table_path(self.tables_dir, name) + "*")
                     .writeStream.foreachBatch(keep)
                     .option("checkpointLocation", self.store.path(f"_checkpoints/{name}"))
                     .trigger(availableNow=True).start())
            query.awaitTermination()

    # Merging

    def _progress(self):
        return None if self.store.current_snapshot("progress") is None else self.store.read_current("progress").first()

    def _version(self, name: str) -> TableStore:
        return TableStore(self.spark, self.store.path(f"versions/{name}"))

    def merge(self) -> None:
        """Bring the merged inventory up to everything landed."""
        name = uuid.uuid4().hex
        version = self._version(name)
        inv = LandedInventory(self.spark, self.tables_dir, self.landed, version)
        until = inv.completed_until
        current = _merged_sightings(inv.keyed, until)
        last = self._progress()
        if last is None:
            parts = merge.merged_parts(current, _time(until))
        else:
            old = self._version(last["version"])
            before = _merged_sightings(old.read_current("observations"), last["until"])
            shrunk = materialize(before.join(current, "sighting", "left_anti").select(*ASSET_KEY).distinct())
            fresh = (current.join(before, "sighting", "left_anti")
                     .unionByName(current.join(shrunk, ASSET_KEY, "left_semi")))
            kept = {p: old.read_current(f"merge_state/{p}").join(shrunk, ASSET_KEY, "left_anti") for p in PARTS}
            parts = merge.fold_parts(kept, merge.merged_parts(materialize(fresh), _time(until)))
        parts["lifecycle"] = parts["lifecycle"].select(*ASSET_KEY, "first_seen", "last_seen")
        version.publish_all(parts, "merge_state")
        history = version.publish(pipeline.history_rows(inv), "history")
        version.publish(pipeline.changes_of_history(history), "changes")
        version.publish(quarantine_rows(inv), "quarantine")
        self.store.publish(self.spark.range(1).select(F.lit(name).alias("version"),
                                                      F.lit(until).cast("bigint").alias("until")), "progress")

    def update(self) -> None:
        self.land()
        self.merge()

    # Results

    def table(self, name: str) -> DataFrame:
        """A table of the current version: observations, history, changes or quarantine."""
        return self._version(self._progress()["version"]).read_current(name)

    def assets(self) -> DataFrame:
        """One summary row per asset, as of the latest end of a completed run."""
        last = self._progress()
        version = self._version(last["version"])
        parts = {p: version.read_current(f"merge_state/{p}") for p in PARTS}
        parts["lifecycle"] = merge.with_activity(parts["lifecycle"], _time(last["until"]))
        return merge.asset_summary(parts)


def update_inventory_stream(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    updater = InventoryUpdater(spark, tables_dir, TableStore(spark, store_root or
                                                             new_store_path(spark, "update_inventory_stream")))
    updater.update()
    return updater.assets()
