"""Jobs that follow the inventory through time: history, changes, matching run by run, lineage
of every record, and the tables behind the dashboards."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.operators import history, identity, manifests, merge, observations, reports, timeline
from netledger.operators.document_diff import document_diff
from netledger.plans.inventory import Inventory
from netledger.plans.pipeline import write_quarantine
from netledger.session import Scratch, materialize
from netledger.sources.store import TableStore

SCOPE = ["tenant_ref", "zone_ref"]
ASSET_KEY = merge.ASSET_KEY


def build_history(inv: Inventory, store: TableStore, by_scope: bool = False) -> DataFrame:
    """Publish ``asset_history``: every version of every asset with its document. With
    ``by_scope`` only the scopes that ``inv`` covers are replaced.

    Versions whose document breaks the asset schema go to quarantine instead. The table
    follows from all runs and observations, so applying a run again changes nothing.
    """
    scratch = Scratch(inv.runs.sparkSession)
    ordered = scratch.write("runs", timeline.run_order(inv.runs))
    arrived = scratch.write("arrived", timeline.arrivals(inv.resolved, ordered).filter("run is not null"))
    versions = scratch.write("versions", timeline.asset_versions(arrived, ordered))
    numbered = scratch.write("numbered", timeline.with_versions(arrived, versions))
    scratch.drop("arrived")
    checked = scratch.write("checked", timeline.version_documents(numbered, versions).withColumn(
        "errors", history.asset_document_errors(F.col("document"), F.col("asset_id"), F.col("tenant_ref"), F.col("zone_ref"))))
    scratch.drop("numbered", "versions")
    write_quarantine(store, observations.quarantine_rows(
        checked.filter(F.size("errors") > 0).withColumn("shard_id", F.lit(None).cast("string")), "entity_resolve_merge",
        "ASSET_SCHEMA_VALIDATION_FAILED", F.col("errors"), F.lit(None).cast("string"), F.struct("asset_id", "document"),
        F.col("asset_id")))
    valid = checked.filter(F.size("errors") == 0).drop("errors", "turn", "versions")
    if by_scope:
        store.write_partitions(valid, "asset_history", SCOPE)
        published = store.read_last_write("asset_history")
    else:
        published = store.publish(valid, "asset_history")
    scratch.drop("checked", "runs")
    return published


def documents_as_of(inv: Inventory, store: TableStore, t: Column) -> DataFrame:
    """Every asset as the inventory knew it at time ``t``: its version and its merged items.

    Runs after ``t`` are left out from the start, so each asset's last version is the one that
    held, and what arrived with the runs before it is merged once. The merge state is stored
    and the rows are put together from it. Assets that break the asset schema have no version.
    """
    ordered = materialize(timeline.run_order(inv.runs).filter(F.col("run_ts") <= t))
    held = materialize(timeline.arrivals(inv.resolved, ordered).filter("run is not null"))
    current = timeline.asset_versions(held, ordered).filter("valid_to is null")
    parts = store.publish_all(merge.merged_parts(held, t), "merge_state")
    parts["lifecycle"] = store.publish(current, "versions")
    documents = merge.export_asset_documents(merge.assemble_assets(
        parts | {"lifecycle": parts["lifecycle"].select(*ASSET_KEY, "first_seen", "last_seen", "active")},
        primary=merge.primary_keys_of_assets(held)))
    broken = documents.filter(F.size(history.asset_document_errors(
        F.col("asset_json"), F.col("asset_id"), F.col("tenant_ref"), F.col("zone_ref"))) > 0)
    return (parts["lifecycle"].select(*ASSET_KEY, "run_id", "valid_from", "first_seen", "last_seen", "active")
            .join(materialize(broken.select(*ASSET_KEY)), ASSET_KEY, "left_anti")
            .join(merge.asset_contents(parts), ASSET_KEY)
            .select(*ASSET_KEY, "run_id", "valid_from", "first_seen", "last_seen", "active", "names", "addresses", "services",
                    "labels", "os_name", "os_confidence", "evidence"))


def history_changes(versions: DataFrame) -> DataFrame:
    """One change event per version: what kind, the diff to the version before, and the latest
    observation the asset held. Feed records name their day in place of a run."""
    before = Window.partitionBy(*ASSET_KEY).orderBy("version_no")
    versions = versions.select("*", F.lag("document").over(before).alias("old"), F.lag("active").over(before).alias("was_active"))
    kind = (F.when(F.col("old").isNull(), "created").when(F.col("was_active") & ~F.col("active"), "deactivated")
            .when(~F.col("was_active") & F.col("active"), "reactivated").otherwise("updated"))
    cited_run = merge.feed_or_run(F.col("latest.run_id"), F.col("latest.observed_at"))
    return versions.select(
        history.change_id_of(*[F.col(c) for c in (*ASSET_KEY, "run_id", "valid_from")]).alias("change_id"), *ASSET_KEY,
        "run_id", F.col("valid_from").alias("observed_at"), kind.alias("change_type"),
        document_diff(F.col("old"), F.col("document")).alias("diff"),
        F.array(F.struct(cited_run.alias("run_id"), "latest.observation_id", "latest.observed_at")).alias("evidence"))


def change_log_errors() -> Column:
    """Broken rules of the change-event schema, diff and evidence included."""
    def rule(broken: Column, message: str) -> Column:
        return F.when(F.coalesce(broken, F.lit(True)), F.lit(message))

    return F.concat(history.change_errors(), F.array_compact(F.array(
        rule(F.size("diff") < 1, "/diff/changes:minItems"),
        rule(F.exists("diff", lambda c: F.coalesce(c["path"] == "", F.lit(True))), "/diff/changes/path:minLength"),
        rule(F.exists("diff", lambda c: ~c["op"].isin("add", "remove", "replace")), "/diff/changes/op:enum"),
        rule(F.exists("diff", lambda c: ~c["semantic_type"].isin(tx.SEMANTIC_TYPES)), "/diff/changes/semantic_type:enum"),
        rule(F.size("evidence") < 1, "/evidence:minItems"),
        rule(F.exists("evidence", lambda e: e["run_id"].isNull() | e["observation_id"].isNull() | e["observed_at"].isNull()),
             "/evidence:required"))))


def log_changes(versions: DataFrame, store: TableStore, by_scope: bool = False) -> DataFrame:
    """Write valid change events to ``asset_change_log`` by day, or by scope, and quarantine the
    others. Writing the same history again replaces the days or scopes it has."""
    scratch = Scratch(versions.sparkSession)
    checked = scratch.write("changes", history_changes(versions).withColumn("errors", change_log_errors()))
    write_quarantine(store, observations.quarantine_rows(
        checked.filter(F.size("errors") > 0).withColumn("shard_id", F.lit(None).cast("string")), "compute_changes",
        "CHANGE_COMPUTE_FAILED", F.col("errors"), F.lit(None).cast("string"),
        F.struct("change_id", "asset_id", "run_id", "observed_at"), F.col("change_id")))
    valid = checked.filter(F.size("errors") == 0).drop("errors")
    if by_scope:
        store.write_partitions(valid, "asset_change_log", SCOPE)
        written = store.read_last_write("asset_change_log")
    else:
        valid = valid.withColumn("day", F.to_date("observed_at"))
        written = store.write_partitions(valid, "asset_change_log", ["day"]).drop("day")
    scratch.drop("changes")
    return written


def resolve_in_order(inv: Inventory, store: TableStore) -> DataFrame:
    """Match observations run after run against the assets that earlier runs left behind.

    The k-th runs of all scopes form one wave, as scopes never meet. Feed records after the last
    run form a last wave of their own. ``asset_keys`` stores which asset owns which identity key
    since which wave.
    """
    ordered = materialize(timeline.run_order(inv.runs))
    last = ordered.groupBy(*SCOPE).agg(F.max("turn").alias("last_turn"))
    keys = F.array_sort(F.array_distinct(identity.key_array(F.col("names"), F.col("addresses"))))
    arrived = materialize(timeline.arrivals(inv.resolved, ordered).join(last, SCOPE, "left").select(
        *SCOPE, "observation_id", F.col("run.run_id").alias("run_id"), F.col("asset_id").alias("hashed_id"),
        keys.alias("keys"), F.coalesce("run.turn", F.col("last_turn") + 1, F.lit(1)).alias("wave")))
    same = [*SCOPE, "wave", "keys", "hashed_id"]
    outcomes = match_waves(arrived.select(*same).distinct())
    resolved = store.publish(arrived.join(outcomes, same).select(
        *SCOPE, "run_id", "observation_id", "outcome", "matched_class", "asset_id", "keys", "wave", "hashed_id"), "resolutions")
    owned = resolved.filter("asset_id is not null").select(*SCOPE, F.explode("keys").alias("k"), "asset_id", "wave")
    store.publish(owned.select(*SCOPE, "k.*", "asset_id", "wave").groupBy(*SCOPE, "key_class", "key_value", "asset_id")
                  .agg(F.min("wave").alias("wave")), "asset_keys")
    write_quarantine(store, observations.quarantine_rows(
        resolved.filter("outcome = 'collision'").withColumn("shard_id", F.lit(None).cast("string")), "entity_resolve_merge",
        "DEDUP_COLLISION", F.array(F.concat(F.lit("/resolution/"), "matched_class", F.lit(":collision"))),
        F.lit(None).cast("string"), F.struct("observation_id", "matched_class", "keys"), F.col("observation_id")))
    return resolved.drop("keys", "wave", "hashed_id")


def match_waves(sightings: DataFrame) -> DataFrame:
    """Add ``outcome``, ``matched_class`` and ``asset_id`` to distinct sets of keys seen in a wave.

    All waves are matched at once, at first as if each sighting were its own hashed asset, and
    again with the assets found, until none changes. A sighting depends on earlier waves only, so
    what is left then is what matching wave after wave gives. Every pass settles at least one more
    wave; most passes settle nearly all. Of the assets that own a key only the least and the
    greatest matter, so a key that many share stays one row per wave.
    """
    scratch = Scratch(sightings.sparkSession)
    seen = scratch.write("seen", sightings.withColumn("sighting", F.monotonically_increasing_id()))
    assets = scratch.write("assets", seen.select(*SCOPE, "hashed_id").distinct().withColumn("own", F.monotonically_increasing_id()))
    key = [*SCOPE, "key_class", "key_value"]
    uses = seen.select("sighting", *SCOPE, "wave", F.explode("keys").alias("k")).select("sighting", *SCOPE, "wave", "k.*")
    # A key that only one wave has never matches anything.
    shared = scratch.write("keys", uses.groupBy(*key).agg(F.min("wave").alias("first"), F.max("wave").alias("last"))
                           .filter("first < last").select(*key, F.monotonically_increasing_id().alias("key")))
    uses = scratch.write("uses", uses.join(shared, key).select(
        "sighting", "wave", "key", tx.rank_in(F.col("key_class"), tx.KEY_CLASSES).alias("rank")))
    found = scratch.write("pass0", seen.join(assets, [*SCOPE, "hashed_id"]).select(
        "sighting", "own", F.col("own").alias("asset"), F.lit(None).cast(uses.schema["rank"].dataType).alias("rank")))
    earlier = Window.partitionBy("key").orderBy("wave").rowsBetween(Window.unboundedPreceding, -1)
    for number in count(1):
        owners = (uses.drop("rank").join(found.select("sighting", "asset"), "sighting").groupBy("key", "wave")
                  .agg(F.min("asset").alias("low"), F.max("asset").alias("high"))
                  .select("key", "wave", F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"))
                  .filter("low is not null"))
        best = (uses.join(owners, ["key", "wave"]).groupBy("sighting", "rank").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                .groupBy("sighting").agg(F.min(F.struct("rank", "low", "high")).alias("best")))
        asset = F.when(F.col("best").isNull(), F.col("own")).when(F.col("best.low") == F.col("best.high"), F.col("best.low"))
        matched = scratch.write(f"pass{number}", found.select("sighting", "own", F.col("asset").alias("before")).join(
            best, "sighting", "left").select("sighting", "own", asset.alias("asset"), "best.rank", asset.eqNullSafe(F.col("before")).alias("same")))
        scratch.drop(f"pass{number - 1}")
        found = matched.drop("same")
        if matched.filter("not same").isEmpty():
            break
    outcome = F.when(F.col("rank").isNull(), "new").when(F.col("asset").isNotNull(), "matched").otherwise("collision")
    classes = F.coalesce(*[F.when(F.col("rank") == tx.rank_in(F.lit(c), tx.KEY_CLASSES), c) for c in tx.KEY_CLASSES])
    named = assets.select(F.col("own").alias("asset"), F.col("hashed_id").alias("asset_id"))
    return (seen.join(found.drop("own"), "sighting").join(named, "asset", "left")
            .select(*sightings.columns, outcome.alias("outcome"), classes.alias("matched_class"), "asset_id"))


def split_assets(inv: Inventory, store: TableStore) -> DataFrame:
    """Devices that their hashed ids count as several assets, as they were seen under different
    keys, with the classes of keys that showed them to be one."""
    resolve_in_order(inv, store)
    return (store.read_current("resolutions").filter("asset_id is not null").groupBy(*ASSET_KEY)
            .agg(F.sort_array(F.collect_set("hashed_id")).alias("hashed_ids"),
                 F.sort_array(F.collect_set("matched_class")).alias("joined_by"), F.count("*").alias("observations"))
            .filter(F.size("hashed_ids") > 1))


def trace_to_source(inv: Inventory, changes: DataFrame, as_of: Column) -> DataFrame:
    """Every asset's observations, every change event and every rejected record with the scanner
    file or feed row it came from. Observations carry the number of their source; nothing but
    these numbers and the sources' hashes is joined."""
    seen = inv.resolved.select(*SCOPE, "asset_id", "observation_id", "observed_at", "artifact_seq", "record_id")
    assets = seen.filter(F.col("observed_at") <= as_of).select(
        F.lit("asset").alias("record_kind"), *SCOPE, F.col("asset_id").alias("trace_id"), "observation_id", "artifact_seq",
        "record_id")
    cited = changes.select(*SCOPE, F.col("change_id").alias("trace_id"), F.col("evidence")[0]["observation_id"].alias("observation_id"))
    sources = seen.select(*SCOPE, "observation_id", "artifact_seq", "record_id")
    events = cited.join(sources, [*SCOPE, "observation_id"], "left").select(F.lit("change").alias("record_kind"), *assets.columns[1:])
    rejected = inv.scan_quarantine.unionByName(inv.feed_quarantine)
    source = F.from_json("record_json", "artifact_seq long, record_id long")
    rejects = rejected.select(F.lit("quarantine").alias("record_kind"), *SCOPE, F.col("record_key").alias("trace_id"),
                              F.lit(None).cast("string").alias("observation_id"), source.alias("s")).select(
        *assets.columns[:5], "s.artifact_seq", "s.record_id")
    files = inv.artifacts.select("artifact_seq", F.col("payload_hash").alias("file_hash"), "run_id")
    feed_rows = inv.table("source_records").select("record_id", F.sha2("body", 256).alias("row_hash"))
    runs = inv.runs.select(*manifests.RUN_KEY, F.lit(True).alias("registered"))
    traced = (reduce(DataFrame.unionByName, [assets, events, rejects]).distinct()
              .join(files.withColumn("file_seq", F.col("artifact_seq")), "artifact_seq", "left")
              .join(feed_rows.withColumn("row_id", F.col("record_id")), "record_id", "left").join(runs, manifests.RUN_KEY, "left"))
    return traced.select(
        "record_kind", *SCOPE, F.col("trace_id").alias("record_id"), "observation_id", F.col("file_seq").alias("artifact_seq"),
        F.col("row_id").alias("source_record_id"), F.coalesce("file_hash", "row_hash").alias("content_hash"), "run_id",
        F.when(F.col("run_id").isNotNull(), F.coalesce("registered", F.lit(False))).alias("run_registered"))


def publish_reports(inv: Inventory, store: TableStore, as_of: Column, changes: DataFrame, rejected: DataFrame) -> DataFrame:
    """Publish the five dashboard tables from one inventory and sum each of them up per scope."""
    resolved = inv.resolved_as_of(as_of)
    assets = materialize(merge.asset_lifecycle(resolved, as_of))
    tables = store.publish_all({
        "inventory_totals": reports.inventory_totals(assets),
        "exposure_surface": reports.exposure_surface(resolved, assets),
        "changes_over_time": reports.changes_over_time(changes),
        "scan_coverage": reports.scan_coverage(manifests.expand_target_ranges(inv.winners), inv.scan_valid),
        "error_summary": reports.error_summary(rejected),
    }, "reports")
    return summarize_reports(tables)


def summarize_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per scope found in any of the published tables."""
    covered = tables["scan_coverage"].filter("declared is not null")
    sums = [
        tables["inventory_totals"].filter("level = 2").select(*SCOPE, "assets", F.col("active").alias("active_assets")),
        tables["exposure_surface"].groupBy(*SCOPE).agg(F.count("*").alias("exposed_ports"), F.sum("assets").alias("exposures")),
        tables["changes_over_time"].groupBy(*SCOPE).agg(F.sum("events").alias("changes")),
        tables["scan_coverage"].select(*SCOPE).distinct().join(
            covered.groupBy(*SCOPE).agg(F.sum("declared").alias("declared"), F.sum("seen").alias("seen")), SCOPE, "left"),
        tables["error_summary"].groupBy(*SCOPE).agg(F.sum("records").alias("rejected")),
    ]
    joined = reduce(lambda a, b: a.join(b, SCOPE, "full_outer"), sums)
    numbers = ["assets", "active_assets", "exposed_ports", "exposures", "changes", "declared", "seen", "rejected"]
    filled = joined.fillna(0, numbers)
    return filled.select(*SCOPE, *numbers[:7], F.when(F.col("declared") > 0, F.col("seen") / F.col("declared")).alias("coverage"),
                         "rejected")
