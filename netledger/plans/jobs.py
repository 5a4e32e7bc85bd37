"""One job per inventory query, each taking (spark, tables_dir) and returning a DataFrame.

``tables_dir`` is a folder holding the raw tables (scan_runs, scan_shards, scan_payloads,
source_records, asset_snapshots, stage_events) as Parquet. Jobs whose purpose is to
persist tables write them into a fresh folder under the session's checkpoint folder
(see ``netledger.session.new_store_path``) and return what they wrote.

Time parameters default to values derived from the data, so every job runs over the
whole tables: ``as_of`` is the latest registered run time; the matching time ``t`` is
the median registered run start; the history probe time is the median stored version
start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators import artifacts as art
from netledger.operators import events, feeds, history, identity, manifests, matching, merge, observations
from netledger.operators import reports, scan_xml
from netledger.plans import pipeline, timeline
from netledger.plans.inventory import Inventory
from netledger.session import new_store_path
from netledger.sources.store import TableStore

SCOPE = ["tenant_ref", "zone_ref"]


def _inv(spark: SparkSession, tables_dir: str) -> Inventory:
    return Inventory(spark, tables_dir)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_store_path(spark, name))


def _lit_ts(value: dt.datetime | None) -> Column:
    """A time as a literal; one without a zone is UTC, whatever the machine's own zone."""
    if value is not None and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def _as_of(inv: Inventory, as_of: dt.datetime | None) -> Column:
    return _lit_ts(as_of if as_of is not None else inv.default_as_of)


def median_run_start(inv: Inventory) -> dt.datetime | None:
    row = inv.runs.agg(F.percentile_approx(F.unix_micros("started_at"), 0.5, 100000).alias("m")).first()
    return None if row is None or row["m"] is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row["m"])


def median_version_start(inv: Inventory) -> dt.datetime | None:
    snaps = inv.table("asset_snapshots")
    row = snaps.agg(F.percentile_approx(F.unix_micros("valid_from"), 0.5, 100000).alias("m")).first()
    return None if row is None or row["m"] is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row["m"])


# Runs, manifests and shards

def apply_manifest_defaults(spark, tables_dir):
    return manifests.apply_manifest_defaults(_inv(spark, tables_dir).table("scan_runs"))


def hash_target_sets(spark, tables_dir):
    return manifests.hash_target_sets(_inv(spark, tables_dir).table("scan_runs"))


def validate_manifests(spark, tables_dir):
    return manifests.validate_manifests(_inv(spark, tables_dir).table("scan_runs"))


def upsert_runs(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return pipeline.upsert_runs_job(inv, _store(spark, "upsert_runs"))


def register_runs(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return pipeline.register_runs_job(inv, _store(spark, "register_runs"))


def fingerprint_manifests(spark, tables_dir, archive_uri: str = "runs-archive"):
    inv = _inv(spark, tables_dir)
    return manifests.fingerprint_manifests(inv.winners, archive_uri).drop("manifest_json")


def expand_target_ranges(spark, tables_dir):
    return manifests.expand_target_ranges(_inv(spark, tables_dir).winners)


def out_of_scope_shard_targets(spark, tables_dir):
    return _inv(spark, tables_dir).out_of_scope.drop("tenant_ref", "zone_ref")


def shard_retry_summary(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return reports.shard_retry_summary(inv.table("scan_shards"), art.rejected_shards(inv.out_of_scope))


# Artifacts and scan payloads

def drop_redelivered_payloads(spark, tables_dir):
    return art.drop_redelivered_payloads(_inv(spark, tables_dir).table("scan_payloads"))


def stage_shard_artifacts(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    pipeline.stage_artifacts_job(inv, _store(spark, "stage_shard_artifacts"))
    return inv.artifacts.select(*art.ARTIFACT_KEY, "artifact_seq", "observed_at", "payload_format", "payload_hash",
                                "parse_status")


def decode_run_payloads(spark, tables_dir, tenant_ref: str | None = None, zone_ref: str | None = None,
                        run_id: str | None = None):
    inv = _inv(spark, tables_dir)
    if run_id is None:
        first = (inv.artifacts.groupBy(*SCOPE, "run_id").count()
                 .orderBy(F.desc("count"), "tenant_ref", "zone_ref", "run_id").first())
        tenant_ref, zone_ref, run_id = first["tenant_ref"], first["zone_ref"], first["run_id"]
    pointers = inv.artifacts.filter((F.col("tenant_ref") == tenant_ref) & (F.col("zone_ref") == zone_ref)
                                    & (F.col("run_id") == run_id))
    payloads = inv.table("scan_payloads").filter(F.col("run_id") == run_id)
    return art.decode_run_payloads(art.with_content(pointers, payloads), tenant_ref, zone_ref, run_id)


def parse_scan_hosts(spark, tables_dir):
    return scan_xml.parse_scan_hosts(_inv(spark, tables_dir).hosts)


def extract_host_names(spark, tables_dir):
    return scan_xml.extract_host_names(_inv(spark, tables_dir).hosts)


def extract_host_addresses(spark, tables_dir):
    return scan_xml.extract_host_addresses(_inv(spark, tables_dir).hosts)


def extract_host_services(spark, tables_dir):
    return scan_xml.extract_host_services(_inv(spark, tables_dir).hosts)


def extract_host_facts(spark, tables_dir):
    return scan_xml.extract_host_facts(_inv(spark, tables_dir).hosts)


def normalize_scan_payloads(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    written = pipeline.normalize_job(inv, _store(spark, "normalize_scan_payloads"))
    return observations.normalized_summary(written)


def mark_normalized(spark, tables_dir):
    return pipeline.mark_normalized(_inv(spark, tables_dir))


def verify_payload_replay(spark, tables_dir):
    from netledger.plans.replay import verify_payload_replay as verify
    return verify(_inv(spark, tables_dir))


# Feed records

def check_json_records(spark, tables_dir):
    return feeds.check_json_records(_inv(spark, tables_dir).table("source_records")).drop("errors")


def adapt_source_records(spark, tables_dir):
    return feeds.adapted_summary(feeds.adapt_source_records(_inv(spark, tables_dir).feed_passing))


def ingest_source_records(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    written = pipeline.ingest_feeds_job(inv, _store(spark, "ingest_source_records"))
    return feeds.ingested_summary(written)


def canonicalize_observations(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    feed = feeds.first_received(feeds.adapt_source_records(inv.feed_passing))
    scan = observations.scan_observations(inv.hosts)
    cols = ["observation_id", "tenant_ref", "zone_ref", "names", "addresses"]
    both = scan.select(*cols).unionByName(feed.select(*cols))
    return observations.canonicalize(both).select(*cols)


def validate_observations(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    feed = feeds.first_received(feeds.adapt_source_records(inv.feed_passing)).drop("received_at")
    scan = observations.scan_observations(inv.hosts)
    both = scan.unionByName(feed.select(*scan.columns))
    return observations.validate_observations(observations.validate(observations.canonicalize(both)))


# Identity and resolution

def identity_keys(spark, tables_dir):
    return identity.identity_keys(_inv(spark, tables_dir).observations)


def choose_primary_key(spark, tables_dir):
    return identity.choose_primary_key(_inv(spark, tables_dir).keyed)


def assign_asset_ids(spark, tables_dir):
    return identity.assign_asset_ids(_inv(spark, tables_dir).keyed)


def hot_identity_keys(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return identity.hot_identity_keys(identity.identity_keys(inv.observations), inv.keyed)


def scope_isolation_check(spark, tables_dir):
    return identity.scope_isolation_check(_inv(spark, tables_dir).keyed)


def _matching_input(inv: Inventory, t: dt.datetime | None):
    t_value = t if t is not None else median_run_start(inv)
    t_col = _lit_ts(t_value)
    signed = matching.prepare(inv.resolved, t_col).filter(F.col("observed_at") >= F.col("t"))
    cands = matching.signature_candidates(signed, matching.valid_at(matching.version_key_index(inv.versions), t_col))
    return signed, cands


def match_candidates(spark, tables_dir, t: dt.datetime | None = None):
    signed, cands = _matching_input(_inv(spark, tables_dir), t)
    return matching.match_candidates(signed, cands)


def cap_candidates(spark, tables_dir, t: dt.datetime | None = None, k: int = 50):
    signed, cands = _matching_input(_inv(spark, tables_dir), t)
    return matching.cap_candidates(signed, cands, k)


def _match_resolution(inv: Inventory, t: dt.datetime | None) -> DataFrame:
    t_value = t if t is not None else median_run_start(inv)
    return matching.resolve(inv.resolved, inv.versions, _lit_ts(t_value))


def resolve_entities_match_mode(spark, tables_dir, t: dt.datetime | None = None):
    inv = _inv(spark, tables_dir)
    resolved = _match_resolution(inv, t)
    store = _store(spark, "resolve_entities_match_mode")
    collisions = resolved.filter(F.col("outcome") == "collision")
    pipeline.write_quarantine(store, observations.quarantine_rows(
        collisions.withColumn("shard_id", F.lit(None).cast("string")), "entity_resolve_merge", "DEDUP_COLLISION",
        F.array(F.concat(F.lit("/resolution/"), F.col("matched_class"), F.lit(":collision"))),
        F.lit(None).cast("string"), F.struct("observation_id", "matched_class", "matched_values"),
        F.col("observation_id")))
    return resolved.select(*SCOPE, "observation_id", "outcome", "matched_class", "asset_id", "candidates_in_class")


def attach_prior_assets(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return matching.attach_prior_assets(inv.resolved, history.upsert_assets(inv.versions))


def explain_resolution(spark, tables_dir, t: dt.datetime | None = None):
    inv = _inv(spark, tables_dir)
    return matching.explain_resolution(_match_resolution(inv, t))


# Merging

def _merged(spark, tables_dir, as_of):
    inv = _inv(spark, tables_dir)
    a = _as_of(inv, as_of)
    return inv, a, inv.merged(a)


def merge_names(spark, tables_dir, as_of=None):
    return _merged(spark, tables_dir, as_of)[2]["names"].drop("last_observation")


def merge_addresses(spark, tables_dir, as_of=None):
    return _merged(spark, tables_dir, as_of)[2]["addresses"].drop("last_observation")


def merge_services(spark, tables_dir, as_of=None):
    return _merged(spark, tables_dir, as_of)[2]["services"].drop("last_observation")


def merge_evidence(spark, tables_dir, as_of=None):
    return _merged(spark, tables_dir, as_of)[2]["evidence"].select(
        *merge.ASSET_KEY, "observation_id", "observed_at", "run_id")


def merge_labels(spark, tables_dir, as_of=None):
    return _merged(spark, tables_dir, as_of)[2]["labels"]


def merge_os(spark, tables_dir, as_of=None):
    return _merged(spark, tables_dir, as_of)[2]["os"].drop("observed_at")


def asset_lifecycle(spark, tables_dir, as_of=None):
    return _merged(spark, tables_dir, as_of)[2]["lifecycle"]


def resolve_merge_assets(spark, tables_dir, as_of=None):
    inv = _inv(spark, tables_dir)
    return pipeline.resolve_merge_job(inv, _store(spark, "resolve_merge_assets"), _as_of(inv, as_of))


def assemble_assets(spark, tables_dir, as_of=None):
    inv, a, parts = _merged(spark, tables_dir, as_of)
    return merge.assemble_assets(parts, primary=merge.primary_keys_of_assets(inv.resolved_as_of(a)))


def export_asset_documents(spark, tables_dir, as_of=None):
    return merge.export_asset_documents(assemble_assets(spark, tables_dir, as_of))


def stale_assets(spark, tables_dir, as_of=None):
    parts = _merged(spark, tables_dir, as_of)[2]
    return reports.stale_assets(parts["lifecycle"], parts["addresses"])


def label_conflicts(spark, tables_dir, as_of=None):
    inv, a, parts = _merged(spark, tables_dir, as_of)
    return reports.label_conflicts(inv.resolved_as_of(a), parts["labels"])


def feed_only_assets(spark, tables_dir, as_of=None):
    inv = _inv(spark, tables_dir)
    return reports.feed_only_assets(inv.resolved_as_of(_as_of(inv, as_of)))


def reconcile_cmdb(spark, tables_dir, as_of=None):
    """Devices missing from the configuration database or from the network, and differing addresses."""
    inv = _inv(spark, tables_dir)
    return reports.reconcile_cmdb(inv.resolved_as_of(_as_of(inv, as_of)))


def inventory_totals(spark, tables_dir, as_of=None):
    inv, a, parts = _merged(spark, tables_dir, as_of)
    return reports.inventory_totals(parts["lifecycle"])


def exposure_surface(spark, tables_dir, as_of=None):
    inv, a, parts = _merged(spark, tables_dir, as_of)
    return reports.exposure_surface(inv.resolved_as_of(a), parts["lifecycle"])


def software_footprint(spark, tables_dir, as_of=None):
    inv, a, parts = _merged(spark, tables_dir, as_of)
    return reports.software_footprint(inv.resolved_as_of(a), parts["lifecycle"])


def exposure_changes(spark, tables_dir, as_of=None):
    inv = _inv(spark, tables_dir)
    a = _as_of(inv, as_of)
    return reports.exposure_changes(inv.resolved_as_of(a), a)


# History

def append_history(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return pipeline.append_history_job(inv, _store(spark, "append_history")).select(
        *SCOPE, "asset_id", "run_id", "valid_from", "valid_to", "observations")


def close_versions(spark, tables_dir):
    return history.close_versions(_inv(spark, tables_dir).versions)


def change_events(spark, tables_dir):
    return history.change_events(_inv(spark, tables_dir).versions)


def lifecycle_events(spark, tables_dir):
    return history.lifecycle_events(_inv(spark, tables_dir).versions)


def compute_asset_changes(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return pipeline.compute_changes_job(inv, _store(spark, "compute_asset_changes"))


def field_diffs(spark, tables_dir, fmt: str = "field_list"):
    return history.field_diffs(_inv(spark, tables_dir).versions, fmt)


def assets_as_of(spark, tables_dir, t: dt.datetime | None = None):
    inv = _inv(spark, tables_dir)
    t_value = t if t is not None else median_version_start(inv)
    return history.assets_as_of(inv.versions, _lit_ts(t_value)).drop("asset_json", "seq")


def find_address_holders(spark, tables_dir):
    """Addresses reported by feeds, each with the stored assets that held it at that time."""
    inv = _inv(spark, tables_dir)
    sightings = inv.feed_valid.select(*SCOPE, "observation_id", "observed_at", F.explode("addresses.ip").alias("ip"))
    return history.find_address_holders(sightings.filter(F.col("ip").isNotNull()), inv.versions)


def upsert_assets(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    store = _store(spark, "upsert_assets")
    return store.publish(history.upsert_assets(inv.versions), "assets_current")


def duplicate_history_rows(spark, tables_dir):
    return history.duplicate_history_rows(_inv(spark, tables_dir).table("asset_snapshots"))


def port_churn(spark, tables_dir):
    return history.port_churn(_inv(spark, tables_dir).versions)


def validate_assets(spark, tables_dir):
    return history.validate_assets(_inv(spark, tables_dir).table("asset_snapshots"))


def trace_evidence(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return history.trace_evidence(inv.table("asset_snapshots"), inv.runs)


def inventory_trend(spark, tables_dir):
    """Assets known, active and stale at the end of every day."""
    return reports.inventory_trend(_inv(spark, tables_dir).table("asset_snapshots"))


def changes_over_time(spark, tables_dir):
    return reports.changes_over_time(history.compute_asset_changes(_inv(spark, tables_dir).versions))


# Reports over observations and events

def scan_coverage(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return reports.scan_coverage(manifests.expand_target_ranges(inv.winners), inv.scan_valid)


def run_freshness_report(spark, tables_dir, as_of=None):
    inv = _inv(spark, tables_dir)
    return reports.run_freshness_report(inv.runs, manifests.expand_target_ranges(inv.winners), _as_of(inv, as_of))


def quarantine_rows(inv: Inventory) -> DataFrame:
    """Every rejected record of every stage."""
    rejected = art.rejected_shards(inv.out_of_scope)
    shard_q = observations.quarantine_rows(
        rejected, "scan_shard", "SHARD_TARGETS_OUT_OF_SCOPE", F.array(F.lit("/targets:out_of_scope")),
        F.lit(None).cast("string"), F.struct("run_id", "shard_id"), F.col("shard_id"))
    cols = observations.QUARANTINE_COLUMNS
    return (inv.run_rejects.withColumn("shard_id", F.lit(None).cast("string"))
            .withColumn("record_key", F.lit(None).cast("string")).select(*cols)
            .unionByName(shard_q.select(*cols))
            .unionByName(inv.scan_quarantine.select(*cols))
            .unionByName(inv.feed_quarantine.select(*cols))
            .unionByName(inv.keyless_quarantine.select(*cols)))


def quarantine_rejects(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    store = _store(spark, "quarantine_rejects")
    written = pipeline.write_quarantine(store, quarantine_rows(inv))
    return reports.quarantine_counts(written)


def error_summary(spark, tables_dir):
    return reports.error_summary(quarantine_rows(_inv(spark, tables_dir)))


def stage_counts(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return reports.stage_counts(inv.runs, inv.artifacts, inv.scan_valid, inv.scan_quarantine, inv.resolved)


def run_collisions(inv: Inventory) -> DataFrame:
    """Match-mode collisions per run, each run matched at its own start time."""
    runs = inv.runs.select(*manifests.RUN_KEY, F.col("started_at").alias("run_start"))
    scan = inv.resolved.filter(F.col("origin") == "scan").join(runs, manifests.RUN_KEY)
    signed = matching.prepare(scan, F.col("run_start")).filter(F.col("observed_at") >= F.col("t"))
    cands = matching.signature_candidates(signed, matching.version_key_index(inv.versions))
    res = matching.resolve_entities(signed, matching.resolve_signatures(cands).withColumnRenamed("asset_id",
                                                                                                 "r_asset_id"))
    return res.filter(F.col("outcome") == "collision")


def contract_counters(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return reports.contract_counters(inv.scan_valid, inv.scan_quarantine, history.upsert_assets(inv.versions),
                                     history.compute_asset_changes(inv.versions), run_collisions(inv))


def stage_durations(spark, tables_dir):
    return events.stage_durations(_inv(spark, tables_dir).table("stage_events"))


def validate_stage_events(spark, tables_dir):
    return events.validate_stage_events(_inv(spark, tables_dir).table("stage_events"))


def classify_errors(spark, tables_dir):
    return events.classify_errors(_inv(spark, tables_dir).table("stage_events"))


def derive_stage_events(spark, tables_dir, archive_uri: str = "runs-archive"):
    inv = _inv(spark, tables_dir)
    changes = pipeline.changes_of_history(pipeline.history_rows(inv))
    dispatches = inv.table("scan_shards").withColumns({c: manifests.default_scope(F.col(c)) for c in SCOPE})
    accepted = dispatches.join(art.rejected_shards(inv.out_of_scope), [*manifests.RUN_KEY, "shard_id"], "left_anti")
    return events.derive_stage_events(
        inv.runs, manifests.fingerprint_manifests(inv.winners, archive_uri), events.shard_results(accepted, inv.artifacts, inv.runs),
        inv.scan_valid, inv.scan_quarantine, inv.resolved, run_collisions(inv), changes)


def approx_distinct_addresses(spark, tables_dir):
    return reports.approx_distinct_addresses(_inv(spark, tables_dir).observations)


def approx_rtt_quantiles(spark, tables_dir):
    return reports.approx_rtt_quantiles(_inv(spark, tables_dir).scan_valid)


def address_moves(spark, tables_dir):
    return reports.address_moves(_inv(spark, tables_dir).observations)


def late_deliveries(spark, tables_dir):
    inv = _inv(spark, tables_dir)
    return reports.late_deliveries(inv.table("scan_payloads"), inv.table("source_records"))


# Whole-history jobs

def backfill_inventory(spark, tables_dir, as_of=None):
    from netledger.plans import backfill
    inv = _inv(spark, tables_dir)
    return backfill.backfill_inventory(inv, _store(spark, "backfill_inventory"), _as_of(inv, as_of))


def replay_run_idempotence(spark, tables_dir, as_of=None):
    from netledger.plans import backfill
    inv = _inv(spark, tables_dir)
    return backfill.replay_run_idempotence(inv, _store(spark, "replay_run_idempotence"), _as_of(inv, as_of))


def rebuild_late_history(spark, tables_dir):
    from netledger.plans import backfill
    return backfill.rebuild_late_history(_inv(spark, tables_dir))


def stream_run_ledger(spark, tables_dir):
    """One row per run with what it brought, kept up as manifests arrive."""
    from netledger.streaming.run_ledger import RunLedger
    return RunLedger(spark, tables_dir, _store(spark, "stream_run_ledger")).update()


def update_inventory_stream(spark, tables_dir):
    from netledger.streaming.inventory_stream import update_inventory_stream as run
    return run(spark, tables_dir)


# The inventory through time

def build_asset_history(spark, tables_dir):
    """Every version of every asset with the document that held from one run to the next."""
    inv = _inv(spark, tables_dir)
    return timeline.build_history(inv, _store(spark, "build_asset_history")).select(
        *SCOPE, "asset_id", "run_id", "valid_from", "valid_to", "first_seen", "last_seen", "active", "document")


def asset_documents_as_of(spark, tables_dir, t: dt.datetime | None = None):
    """Every asset's names, addresses, services, labels and evidence as they were known at ``t``."""
    inv = _inv(spark, tables_dir)
    t_value = t if t is not None else median_run_start(inv)
    return timeline.documents_as_of(inv, _store(spark, "asset_documents_as_of"), _lit_ts(t_value))


def _change_log(inv: Inventory, store: TableStore) -> DataFrame:
    return timeline.log_changes(timeline.build_history(inv, store), store)


def asset_change_log(spark, tables_dir):
    """What changed in each version, as a diff that leads from one document to the next."""
    return _change_log(_inv(spark, tables_dir), _store(spark, "asset_change_log"))


def resolve_runs_in_order(spark, tables_dir):
    """Each observation matched to the assets that the runs before its own left behind."""
    return timeline.resolve_in_order(_inv(spark, tables_dir), _store(spark, "resolve_runs_in_order"))


def find_split_assets(spark, tables_dir):
    """Devices that were seen under different keys and so have several hashed ids."""
    return timeline.split_assets(_inv(spark, tables_dir), _store(spark, "find_split_assets"))


def trace_records_to_source(spark, tables_dir, as_of=None):
    """The scanner file or feed row behind every asset, change event and rejected record."""
    inv = _inv(spark, tables_dir)
    changes = _change_log(inv, _store(spark, "trace_records_to_source"))
    return timeline.trace_to_source(inv, changes, _as_of(inv, as_of))


def publish_reporting_tables(spark, tables_dir, as_of=None):
    """The dashboard tables, published together, and one summary row per scope."""
    inv = _inv(spark, tables_dir)
    store = _store(spark, "publish_reporting_tables")
    return timeline.publish_reports(inv, store, _as_of(inv, as_of), _change_log(inv, store), quarantine_rows(inv))
