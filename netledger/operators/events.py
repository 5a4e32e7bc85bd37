"""Pipeline stage events: validation, error classification, durations, and events
derived from stored results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.functions.hashing import stable_hash

RUN_KEY = ["tenant_ref", "zone_ref", "run_id"]


def distinct_events(events: DataFrame) -> DataFrame:
    """Re-sent events (same event_id) counted once: the smallest event_seq is kept."""
    cols = [c for c in events.columns if c != "event_id"]
    return (events.groupBy("event_id").agg(F.min_by(F.struct(*cols), F.col("event_seq")).alias("e"))
                  .select("event_id", "e.*"))


def classify_errors(events: DataFrame) -> DataFrame:
    e = distinct_events(events).select("event_id", F.posexplode(F.coalesce("errors", F.array())).alias("position",
                                                                                                       "err"))
    code = F.col("err.code")
    return e.select("event_id", "position", code.alias("code"), tx.severity_of(code).alias("severity"),
                    tx.retryable_of(code).alias("retryable"), tx.is_listed(code).alias("listed"))


def stage_durations(events: DataFrame) -> DataFrame:
    e = distinct_events(events)

    def secs(end: Column, start: Column) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 1e6

    runs = e.groupBy(*RUN_KEY).agg(
        F.min(F.when(F.col("event_type") == "run.started", F.col("emitted_at"))).alias("s"),
        F.max(F.when(F.col("event_type") == "run.completed", F.col("emitted_at"))).alias("c"))
    shards = e.filter(F.col("shard_id").isNotNull()).groupBy(*RUN_KEY, "shard_id").agg(
        F.min(F.when(F.col("event_type") == "shard.started", F.col("emitted_at"))).alias("s"),
        F.max(F.when(F.col("event_type") == "shard.completed", F.col("emitted_at"))).alias("c"))
    return (runs.select(*RUN_KEY, F.lit(None).cast("string").alias("shard_id"), F.lit("orchestrate").alias("stage"),
                        secs(F.col("c"), F.col("s")).alias("duration_seconds"))
            .unionByName(shards.select(*RUN_KEY, "shard_id", F.lit("scan_shard").alias("stage"),
                                       secs(F.col("c"), F.col("s")).alias("duration_seconds"))))


def _stage_of(event_type: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, v in tx.EVENT_STAGE.items():
        expr = F.when(event_type == k, F.lit(v)).otherwise(expr)
    return expr


def event_errors() -> Column:
    v = F.try_parse_json("payload")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    et = F.col("event_type")

    def typ(key: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))

    def is_string(key: str) -> Column:
        return F.coalesce(typ(key) == "STRING", F.lit(False))

    def nonneg_int(key: str) -> Column:
        return F.coalesce((typ(key) == "BIGINT") & (F.try_variant_get(v, f"$.{key}", "bigint") >= 0), F.lit(False))

    status_ok = F.coalesce(F.try_variant_get(v, "$.status", "string").isin(tx.FINAL_RUN_STATUSES)
                           & is_string("status"), F.lit(False))
    uris = F.try_variant_get(v, "$.raw_artifact_uris", "array<variant>")
    uris_ok = F.coalesce(F.forall(uris, lambda u: F.schema_of_variant(u) == "STRING"), F.lit(False))
    shape_ok = (F.when(et == "run.started", is_string("run_manifest_ref"))
                .when(et == "run.completed", status_ok)
                .when(et == "shard.started", is_string("shard_id")
                      & F.coalesce((typ("target_count") == "BIGINT")
                                   & (F.try_variant_get(v, "$.target_count", "bigint") >= 1), F.lit(False)))
                .when(et == "shard.completed", is_string("shard_id") & status_ok & uris_ok)
                .when(et == "normalize.completed", nonneg_int("parsed_count") & nonneg_int("invalid_count"))
                .when(et == "dedup.completed", nonneg_int("assets_upserted") & nonneg_int("collisions"))
                .when(et == "changes.completed", nonneg_int("change_events_written"))
                .otherwise(F.lit(True)))

    def rule(cond: Column, msg: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(True)), F.lit(msg))

    scalar = F.array(
        rule(F.length("event_id") < 8, "/event_id:minLength"),
        rule(F.length("run_id") < 8, "/run_id:minLength"),
        rule(F.col("tenant_ref") == "", "/tenant_ref:minLength"),
        rule(F.col("zone_ref") == "", "/zone_ref:minLength"),
        rule(~et.isin(list(tx.EVENT_STAGE)), "/event_type:enum"),
        F.when(et.isin(list(tx.EVENT_STAGE)) & ~F.col("stage").eqNullSafe(_stage_of(et)), F.lit("/stage:const")),
        F.when(~is_object, F.lit("/payload:type")),
        F.when(is_object & ~shape_ok, F.lit("/payload:shape")),
    )
    per_error = F.flatten(F.transform(F.coalesce("errors", F.array()), lambda e, i: F.array(
        F.when(e["code"].isNull(), F.format_string("/errors/%d/code:required", i)),
        F.when(e["message"].isNull(), F.format_string("/errors/%d/message:required", i)),
        F.when(F.coalesce(~e["severity"].isin(tx.SEVERITIES), F.lit(True)),
               F.format_string("/errors/%d/severity:enum", i)),
        F.when(e["retryable"].isNull(), F.format_string("/errors/%d/retryable:required", i)))))
    return F.concat(F.array_compact(scalar), F.array_compact(per_error))


def validate_stage_events(events: DataFrame) -> DataFrame:
    e = events.select("event_seq", event_errors().alias("errors"))
    return e.select("event_seq", (F.size("errors") == 0).alias("valid"), F.size("errors").alias("error_count"))


def _event(df: DataFrame, event_type: str, emitted: Column, payload: Column, shard: Column | None = None) -> DataFrame:
    shard = shard if shard is not None else F.lit(None).cast("string")
    stage = tx.EVENT_STAGE[event_type]
    return df.select(
        F.lit(tx.SCHEMA_VERSION).alias("schema_version"),
        F.concat(F.lit("evt-"), stable_hash(F.lit(event_type), F.col("tenant_ref"), F.col("zone_ref"),
                                            F.col("run_id"), F.coalesce(shard, F.lit("")))).alias("event_id"),
        F.lit(event_type).alias("event_type"), emitted.alias("emitted_at"), *RUN_KEY,
        F.lit(stage).alias("stage"), shard.alias("shard_id"), F.to_json(payload).alias("payload"))


def shard_results(dispatches: DataFrame, artifacts: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per dispatched shard of a registered run: when it was first sent out, how many
    targets its last attempt had, and the files it delivered. A dispatch without targets asks
    for all of its run's."""
    shard = [*RUN_KEY, "shard_id"]
    sent = dispatches.groupBy(*shard).agg(
        F.min("dispatched_at").alias("dispatched_at"),
        F.max_by(F.coalesce(F.size("targets"), F.lit(0)), F.struct("attempt", "dispatch_id")).alias("own_targets"))
    files = artifacts.groupBy(*shard).agg(F.max("delivered_at").alias("delivered_at"),
                                          F.array_sort(F.collect_set("payload_uri")).alias("raw_artifact_uris"))
    own = F.when(F.col("own_targets") > 0, F.col("own_targets")).otherwise(F.col("target_count"))
    return (sent.join(runs.select(*RUN_KEY, "status", "target_count", F.coalesce("ended_at", "started_at").alias("run_time")), RUN_KEY)
            .join(files, shard, "left")
            .select(*shard, "status", "dispatched_at", F.coalesce("delivered_at", "run_time").alias("completed_at"),
                    own.alias("target_count"), F.coalesce("raw_artifact_uris", F.array().cast("array<string>")).alias("raw_artifact_uris")))


def derive_stage_events(runs: DataFrame, manifests: DataFrame, shards: DataFrame, scan_valid: DataFrame,
                        scan_quarantine: DataFrame, resolved: DataFrame, collisions: DataFrame, changes: DataFrame) -> DataFrame:
    """Run, shard, normalize, dedup and changes events rebuilt from stored results.

    ``shards`` comes from ``shard_results``; a shard ends as its run did. Events of later
    stages are stamped with the run's time (end, else start); ids are stable hashes of type,
    scope, run and shard so rebuilding yields identical rows.
    """
    run_time = F.coalesce("ended_at", "started_at")
    finished = F.col("status").isin(tx.FINAL_RUN_STATUSES)
    started = _event(runs.join(manifests.select(*RUN_KEY, "manifest_uri"), RUN_KEY, "left"), "run.started",
                     F.col("started_at"), F.struct(F.col("manifest_uri").alias("run_manifest_ref")))
    completed = _event(runs.filter(finished), "run.completed", run_time, F.struct("status"))
    shard_started = _event(shards, "shard.started", F.col("dispatched_at"), F.struct("shard_id", "target_count"), F.col("shard_id"))
    shard_done = _event(shards.filter(finished), "shard.completed", F.col("completed_at"),
                        F.struct("shard_id", "status", "raw_artifact_uris"), F.col("shard_id"))
    counts = {
        "parsed_count": (scan_valid, F.count("*")),
        "invalid_count": (scan_quarantine, F.count("*")),
        "assets_upserted": (resolved.filter(F.col("origin") == "scan"), F.count_distinct("asset_id")),
        "collisions": (collisions, F.count("*")),
        "change_events_written": (changes, F.count("*")),
    }
    per_run = runs.select(*RUN_KEY, run_time.alias("t"))
    for name, (rows, number) in counts.items():
        per_run = per_run.join(rows.groupBy(*RUN_KEY).agg(number.alias(name)), RUN_KEY, "left")
    per_run = per_run.fillna(0, list(counts))
    norm = _event(per_run, "normalize.completed", F.col("t"), F.struct("parsed_count", "invalid_count"))
    dedup = _event(per_run, "dedup.completed", F.col("t"), F.struct("assets_upserted", "collisions"))
    chg = _event(per_run, "changes.completed", F.col("t"), F.struct("change_events_written"))
    return (started.unionByName(completed).unionByName(shard_started).unionByName(shard_done)
            .unionByName(norm).unionByName(dedup).unionByName(chg))


# Reference SQL (DuckDB dialect) stating what stage_durations returns.
STAGE_DURATIONS_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_seq) AS copy FROM stage_events)
  WHERE copy = 1
),
runs AS (
  SELECT tenant_ref, zone_ref, run_id, CAST(NULL AS VARCHAR) AS shard_id, 'orchestrate' AS stage,
    min(emitted_at) FILTER (WHERE event_type = 'run.started') AS s,
    max(emitted_at) FILTER (WHERE event_type = 'run.completed') AS c
  FROM e GROUP BY tenant_ref, zone_ref, run_id
),
shards AS (
  SELECT tenant_ref, zone_ref, run_id, shard_id, 'scan_shard' AS stage,
    min(emitted_at) FILTER (WHERE event_type = 'shard.started') AS s,
    max(emitted_at) FILTER (WHERE event_type = 'shard.completed') AS c
  FROM e WHERE shard_id IS NOT NULL GROUP BY tenant_ref, zone_ref, run_id, shard_id
)
SELECT tenant_ref, zone_ref, run_id, shard_id, stage,
  (epoch_us(c) - epoch_us(s)) / 1e6 AS duration_seconds
FROM (SELECT * FROM runs UNION ALL SELECT * FROM shards)
"""

# Reference SQL (DuckDB dialect) stating what classify_errors returns; the taxonomy rows
# are the error codes with their severity and retryability.
ERROR_CLASSES_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_seq) AS copy FROM stage_events)
  WHERE copy = 1
),
taxonomy(code, severity, retryable) AS (VALUES
  ('SCAN_TIMEOUT', 'warning', true),
  ('SCAN_EXEC_ERROR', 'error', true),
  ('RAW_ARTIFACT_WRITE_FAILED', 'error', true),
  ('CHANGE_COMPUTE_FAILED', 'error', true),
  ('TARGET_PARSE_ERROR', 'error', false),
  ('OBSERVATION_SCHEMA_VALIDATION_FAILED', 'error', false),
  ('ASSET_SCHEMA_VALIDATION_FAILED', 'error', false),
  ('DEDUP_COLLISION', 'error', false)
),
items AS (
  SELECT event_id, CAST(generate_subscripts(errors, 1) - 1 AS INTEGER) AS position, unnest(errors).code AS code
  FROM e WHERE errors IS NOT NULL
)
SELECT i.event_id, i.position, i.code, coalesce(t.severity, 'error') AS severity,
  coalesce(t.retryable, false) AS retryable, t.code IS NOT NULL AS listed
FROM items i LEFT JOIN taxonomy t ON i.code = t.code
"""
