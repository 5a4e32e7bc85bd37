"""Stage jobs that persist their results in a TableStore.

Logs (observations, quarantine, history, changes, raw payloads) are keyed by run, so a
retried run replaces only its own rows.
Current-state tables (runs, assets, merge state) are published as new snapshots whose
pointer is written last. Nothing here deletes data it did not write in the same run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.operators import artifacts as art
from netledger.operators import history, merge, observations
from netledger.operators.manifests import RUN_KEY, fingerprint_manifests, upsert_runs
from netledger.plans.inventory import Inventory
from netledger.session import materialize
from netledger.sources.store import TableStore

# The reason keeps the rejects of different checks in one stage apart.
QUARANTINE_KEY = ["stage", "reason_code", *RUN_KEY]


def write_quarantine(store: TableStore, rows: DataFrame, redone: DataFrame | None = None,
                     stage: str = "normalize_validate", reason: str = tx.OBSERVATION_INVALID) -> DataFrame:
    """Write rejected records, replacing those stored for the same stage, reason and run.

    ``redone`` names the runs whose rejects of that stage and reason ``rows`` lists in full.
    Those that have none any more get an empty mark in place of what an earlier attempt left.
    """
    rows = rows.select(*observations.QUARANTINE_COLUMNS)
    if redone is not None and store.exists("quarantine"):
        rows = materialize(rows)
        own = redone.select(F.lit(stage).alias("stage"), F.lit(reason).alias("reason_code"), *RUN_KEY)
        left = store.read("quarantine").select(*QUARANTINE_KEY).intersect(own).subtract(rows.select(*QUARANTINE_KEY))
        rows = rows.unionByName(materialize(left), allowMissingColumns=True)
    store.write_partitions(rows, "quarantine", QUARANTINE_KEY)
    return read_quarantine(store)


def read_quarantine(store: TableStore) -> DataFrame:
    """Stored rejects without the marks of runs that have none left."""
    return store.read("quarantine").filter("record_json is not null")


def register_runs_job(inv: Inventory, store: TableStore) -> DataFrame:
    """Upsert accepted runs, keep rejected manifests aside, store each manifest by run."""
    fp = fingerprint_manifests(inv.winners, store.root)
    store.write_partitions(fp, "manifests", RUN_KEY)
    write_quarantine(store, inv.run_rejects, inv.winners, "orchestrate", tx.MANIFEST_REJECTED)
    return store.publish(inv.runs, "runs")


def upsert_runs_job(inv: Inventory, store: TableStore) -> DataFrame:
    return store.publish(upsert_runs(inv.table("scan_runs")), "runs_current")


def stage_artifacts_job(inv: Inventory, store: TableStore) -> DataFrame:
    """Archive payload bytes and pointer rows by run and shard.

    Only shards with an artifact not stored yet are written, each of them whole, so neither a
    repeated call nor one after a half-done write stores anything twice.
    """
    shard = [*RUN_KEY, "shard_id"]
    pointers = inv.artifacts
    if store.exists("artifacts"):
        new = pointers.join(store.read("artifacts").select(*art.ARTIFACT_KEY), art.ARTIFACT_KEY, "left_anti")
        pointers = materialize(pointers.join(new.select(*shard).distinct(), shard, "left_semi"))
    payloads = art.with_content(pointers.select("artifact_seq", *art.ARTIFACT_KEY), inv.table("scan_payloads"))
    store.write_partitions(payloads, "raw_payloads", shard)
    store.write_partitions(pointers, "artifacts", shard)
    return store.read("artifacts")


def normalize_job(inv: Inventory, store: TableStore) -> DataFrame:
    """Write valid observations by run, quarantine rows by stage and run, and artifact status."""
    obs = store.write_partitions(inv.scan_valid, "observations", RUN_KEY)
    write_quarantine(store, inv.scan_quarantine, inv.winners)
    store.publish(mark_normalized(inv), "artifact_status")
    return obs


def mark_normalized(inv: Inventory) -> DataFrame:
    key = art.ARTIFACT_KEY
    valid = inv.scan_valid.groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("valid_hosts"))
    q = (inv.hosts.filter(F.col("host_index").isNull() | F.col("observation_id").isNotNull())
         .select(*key, F.coalesce("observation_id", "artifact_id").alias("record_key"))
         .join(inv.scan_quarantine.select("tenant_ref", "zone_ref", "run_id", "record_key"),
               ["tenant_ref", "zone_ref", "run_id", "record_key"], "left_semi"))
    quarantined = q.groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("quarantined"))
    out = inv.artifacts.select(*key).join(valid, key, "left").join(quarantined, key, "left")
    return out.select(*key, F.when(F.col("valid_hosts") > 0, F.lit("normalized")).otherwise(F.lit("raw_only"))
                      .alias("parse_status"),
                      F.coalesce("valid_hosts", F.lit(0)).alias("valid_hosts"),
                      F.coalesce("quarantined", F.lit(0)).alias("quarantined"))


def ingest_feeds_job(inv: Inventory, store: TableStore) -> DataFrame:
    """Write feed observations by source and day; quarantine rejected records."""
    obs = inv.feed_valid.withColumn("day", F.to_date("observed_at"))
    write_quarantine(store, inv.feed_quarantine)
    return store.write_partitions(obs, "feed_observations", ["source_kind", "day"])


def history_rows(inv: Inventory) -> DataFrame:
    """One version per (asset, registered run) in which scan observations saw the asset."""
    scan = inv.resolved.filter(F.col("origin") == "scan")
    runs = inv.runs.select(*RUN_KEY, F.coalesce("ended_at", "started_at").alias("run_ts"))
    g = scan.groupBy("tenant_ref", "zone_ref", "asset_id", "run_id").agg(
        F.count_distinct("observation_id").alias("observations"))
    return g.join(runs, RUN_KEY).select("tenant_ref", "zone_ref", "asset_id", "run_id",
                                        F.col("run_ts").alias("valid_from"),
                                        F.lit(None).cast("timestamp").alias("valid_to"), "observations")


def append_history_job(inv: Inventory, store: TableStore) -> DataFrame:
    return store.write_partitions(history_rows(inv), "history", RUN_KEY)


def changes_of_history(hist: DataFrame) -> DataFrame:
    """Created for an asset's first version, updated for later ones (ordered by time, run)."""
    w = Window.partitionBy("tenant_ref", "zone_ref", "asset_id").orderBy("valid_from", "run_id")
    return hist.select("tenant_ref", "zone_ref", "asset_id", "run_id", F.col("valid_from").alias("observed_at"),
                       F.when(F.row_number().over(w) == 1, F.lit("created")).otherwise(F.lit("updated"))
                       .alias("change_type"))


def compute_changes_job(inv: Inventory, store: TableStore) -> DataFrame:
    """Typed changes of stored history; invalid ones go to quarantine, valid ones are appended by run."""
    changes = history.compute_asset_changes(inv.versions).withColumn("errors", history.change_errors())
    bad = changes.filter(F.size("errors") > 0)
    write_quarantine(store, observations.quarantine_rows(
        bad.withColumn("shard_id", F.lit(None).cast("string")), "compute_changes", "CHANGE_COMPUTE_FAILED",
        F.col("errors"), F.lit(None).cast("string"), F.struct("change_id", "asset_id", "run_id", "observed_at"),
        F.col("change_id")))
    good = changes.filter(F.size("errors") == 0).drop("errors")
    store.write_partitions(good.withColumn("day", F.to_date("observed_at")), "change_log", ["day"])
    return changes.drop("errors")


def resolve_merge_job(inv: Inventory, store: TableStore, as_of: Column) -> DataFrame:
    """Keep narrow merge state, validate and publish assets, append history and change
    events, and quarantine keyless observations and invalid assets (one write, so a
    retry replaces the stage's rows whole)."""
    resolved = inv.resolved_as_of(as_of)
    parts = merge.merged_parts(resolved, as_of)
    stored = store.publish_all(parts, "merge_state")
    summary = merge.asset_summary(stored)
    docs = merge.assemble_assets(stored, primary=merge.primary_keys_of_assets(resolved))
    exported = merge.export_asset_documents(docs)
    checked = materialize(exported.withColumn("errors", history.asset_document_errors(
        F.col("asset_json"), F.col("asset_id"), F.col("tenant_ref"), F.col("zone_ref"))))
    invalid_assets = observations.quarantine_rows(
        checked.filter(F.size("errors") > 0).withColumn("run_id", F.lit(None).cast("string"))
        .withColumn("shard_id", F.lit(None).cast("string")),
        "entity_resolve_merge", "ASSET_SCHEMA_VALIDATION_FAILED", F.col("errors"), F.lit(None).cast("string"),
        F.struct("asset_id"), F.col("asset_id"))
    cols = observations.QUARANTINE_COLUMNS
    write_quarantine(store, inv.keyless_quarantine.select(*cols).unionByName(invalid_assets.select(*cols)))
    store.publish(checked.filter(F.size("errors") == 0).drop("errors"), "assets_current")
    hist = store.write_partitions(history_rows(inv), "history", RUN_KEY)
    store.write_partitions(changes_of_history(hist), "changes", RUN_KEY)
    return summary
