"""Run manifests: defaults, target fingerprints, validation, run registration,
target ranges and the shard scope check.

A run is delivered several times (first while running, then with its final
status, sometimes again or stale). Every operator here picks the winning delivery
per (tenant_ref, zone_ref, run_id) with an aggregate (max_by over the delivery
order), which partially aggregates before the shuffle and so tolerates a hot scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.functions.jsonfmt import canonical_json, spaced_json, target_json
from netledger.functions.net import IPV4_TEXT, ipv4_to_long
from netledger.functions.text import is_empty, ustrip

SCOPE = ["tenant_ref", "zone_ref"]
RUN_KEY = ["tenant_ref", "zone_ref", "run_id"]


def default_scope(c: Column) -> Column:
    """Null, empty or blank scope parts become 'default'; other values are kept as given."""
    return F.when(c.isNull() | (ustrip(c) == ""), F.lit("default")).otherwise(c)


def targets_hash_of(targets: Column) -> Column:
    """Order-independent SHA-256 of a target list: sorted canonical texts joined by newlines."""
    texts = F.array_sort(F.transform(F.coalesce(targets, F.array()), target_json))
    return F.sha2(F.array_join(texts, "\n"), 256)


def hash_target_sets(scan_runs: DataFrame) -> DataFrame:
    """Per delivery, the fingerprint of its target list (a supplied hash is ignored)."""
    return scan_runs.select("delivery_id", targets_hash_of(F.col("target_set.targets")).alias("targets_hash"))


def with_defaults(scan_runs: DataFrame) -> DataFrame:
    """Deliveries with scope, trigger type, status, scanner name and target hash filled in."""
    supplied = F.col("target_set.targets_hash")
    return (scan_runs
            .withColumn("tenant_ref", default_scope(F.col("tenant_ref")))
            .withColumn("zone_ref", default_scope(F.col("zone_ref")))
            .withColumn("trigger_type", F.when(is_empty(F.col("trigger.type")), F.lit("adhoc"))
                        .otherwise(F.col("trigger.type")))
            .withColumn("status", F.when(is_empty(F.col("status")), F.lit("running")).otherwise(F.col("status")))
            .withColumn("scanner_name", F.when(is_empty(F.col("scanner.name")), F.lit("nmap"))
                        .otherwise(F.col("scanner.name")))
            .withColumn("targets_hash", F.when(is_empty(supplied), targets_hash_of(F.col("target_set.targets")))
                        .otherwise(supplied)))


def apply_manifest_defaults(scan_runs: DataFrame) -> DataFrame:
    return with_defaults(scan_runs).select(
        "delivery_id", "tenant_ref", "zone_ref", "trigger_type", "status", "scanner_name", "targets_hash")


def _rule(cond: Column, message: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(True)), F.lit(message))


def manifest_errors() -> Column:
    """Broken rules of a defaulted delivery, one entry per violation (each bad target counts)."""
    prof = F.col("scan_profile")
    shard = F.col("sharding")
    targets = F.col("target_set.targets")
    scalar = F.array(
        _rule(F.col("schema_version") != tx.SCHEMA_VERSION, "/schema_version:const"),
        _rule(F.length("run_id") < 8, "/run_id:minLength"),
        _rule(F.col("tenant_ref") == "", "/tenant_ref:minLength"),
        _rule(F.col("zone_ref") == "", "/zone_ref:minLength"),
        _rule(~F.col("trigger_type").isin(tx.TRIGGER_TYPES), "/trigger/type:enum"),
        _rule(is_empty(F.col("targets_hash")), "/target_set/targets_hash:required"),
        _rule(F.coalesce(F.size(targets), F.lit(0)) < 1, "/target_set/targets:minItems"),
        _rule(is_empty(prof["name"]), "/scan_profile/name:required"),
        _rule(~prof["mode"].isin(tx.SCAN_MODES), "/scan_profile/mode:enum"),
        F.when(prof["timing_template"].isNotNull() & ~prof["timing_template"].isin(tx.TIMING_TEMPLATES),
               F.lit("/scan_profile/timing_template:enum")),
        F.when(prof["max_runtime_seconds"] < 1, F.lit("/scan_profile/max_runtime_seconds:minimum")),
        F.when(shard.isNotNull() & F.coalesce(shard["shard_count"] < 1, F.lit(True)),
               F.lit("/sharding/shard_count:minimum")),
        F.when(shard.isNotNull() & shard["strategy"].isNotNull() & ~shard["strategy"].isin(tx.SHARD_STRATEGIES),
               F.lit("/sharding/strategy:enum")),
        F.when(F.exists(F.coalesce(shard["shards"], F.array()), lambda s: is_empty(s["shard_id"])),
               F.lit("/sharding/shards/shard_id:minLength")),
        _rule(F.col("started_at").isNull(), "/started_at:required"),
        _rule(~F.col("status").isin(tx.RUN_STATUSES), "/status:enum"),
    )
    per_target = F.flatten(F.transform(
        F.coalesce(targets, F.array()),
        lambda t, i: F.array(
            F.when(F.coalesce(~t["type"].isin(tx.TARGET_TYPES), F.lit(True)),
                   F.format_string("/target_set/targets/%d/type:enum", i)),
            F.when(is_empty(t["value"]), F.format_string("/target_set/targets/%d/value:minLength", i)),
        )))
    return F.concat(F.array_compact(scalar), F.array_compact(per_target))


def validate_manifests(scan_runs: DataFrame) -> DataFrame:
    """Every delivery checked against the run manifest schema after defaults."""
    d = with_defaults(scan_runs).withColumn("errors", manifest_errors())
    return d.select("delivery_id", (F.size("errors") == 0).alias("valid"),
                    F.size("errors").alias("error_count"), "errors")


def winning_deliveries(scan_runs: DataFrame) -> DataFrame:
    """Per (scope, run_id), the delivery with the greatest (received_at, delivery_id)."""
    d = with_defaults(scan_runs).filter(F.col("run_id").isNotNull())
    cols = [c for c in d.columns if c not in RUN_KEY]
    order = F.struct("received_at", "delivery_id")
    return (d.groupBy(*RUN_KEY)
             .agg(F.max_by(F.struct(*cols), order).alias("w"))
             .select(*RUN_KEY, "w.*"))


def upsert_runs(scan_runs: DataFrame) -> DataFrame:
    """The current run table: later deliveries replace earlier ones, no validation."""
    return winning_deliveries(scan_runs).select(
        *RUN_KEY, "status", "started_at", "ended_at", "delivery_id", "received_at")


def validated_winners(scan_runs: DataFrame) -> DataFrame:
    """The winning delivery of each run with its manifest ``errors`` and ``valid`` flag."""
    w = winning_deliveries(scan_runs).withColumn("errors", manifest_errors())
    return w.withColumn("valid", F.size("errors") == 0)


def split_registration(w: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted runs, rejected final deliveries and the winning manifests themselves."""
    accepted = w.filter("valid").select(
        *RUN_KEY, "status", "trigger_type", "started_at", "ended_at",
        F.coalesce(F.size("target_set.targets"), F.lit(0)).alias("target_count"),
        "targets_hash", "delivery_id")
    rejects = w.filter(~F.col("valid")).select(
        "run_id", *SCOPE, F.lit("orchestrate").alias("stage"), F.lit(tx.MANIFEST_REJECTED).alias("reason_code"),
        "errors", F.lit(None).cast("string").alias("payload_uri"),
        F.to_json(F.struct(*[c for c in w.columns if c not in ("errors", "valid")])).alias("record_json"),
        F.lit(None).cast("string").alias("shard_id"), F.col("delivery_id").cast("string").alias("record_key"))
    return accepted, rejects, w


def register_runs(scan_runs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted runs, rejected final deliveries and the winning manifests themselves.

    The winning delivery of each run is validated; an invalid one leaves the run
    without a row (an earlier valid delivery does not stand in) and is rejected.
    """
    return split_registration(validated_winners(scan_runs))


def run_ts(runs: DataFrame) -> Column:
    """A run's time: its end, else its start."""
    return F.coalesce(runs["ended_at"], runs["started_at"])


def fingerprint_manifests(winners: DataFrame, archive_uri: str) -> DataFrame:
    """SHA-256 of each stored manifest's canonical JSON, plus its storage locations.

    The manifest is the winning delivery as registered (defaults applied), without
    its storage locations; keys are sorted, a space follows each
    comma and colon, and times are whole-second UTC text.
    """
    fields = ["schema_version", "run_id", "tenant_ref", "zone_ref", "trigger", "target_set", "scan_profile",
              "sharding", "scanner", "started_at", "ended_at", "status"]
    m = winners.select(*RUN_KEY, "delivery_id",
                       F.struct(*[F.col(f) for f in fields]).alias("manifest"),
                       "trigger_type", "targets_hash", "scanner_name")
    m = m.withColumn("manifest", F.col("manifest")
                     .withField("trigger.type", F.col("trigger_type"))
                     .withField("target_set.targets_hash", F.col("targets_hash"))
                     .withField("scanner.name", F.col("scanner_name")))
    dtype = m.schema["manifest"].dataType
    prefix = F.concat(F.lit(archive_uri.rstrip("/") + "/runs/"), F.col("run_id"), F.lit("/"))
    text = spaced_json(canonical_json(F.col("manifest"), dtype))
    return m.select(*RUN_KEY, "delivery_id",
                    F.sha2(text, 256).alias("manifest_hash"),
                    F.concat(prefix, F.lit("manifest.json")).alias("manifest_uri"),
                    prefix.alias("raw_prefix_uri"),
                    text.alias("manifest_json"))


def _bounds(ttype: Column, value: Column) -> Column:
    """struct(first_ip, last_ip, error) for one target."""
    cidr_re = r"^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})/(\d{1,2})$"
    cidr_ip = ipv4_to_long(F.regexp_extract(value, cidr_re, 1))
    cidr_n = F.regexp_extract(value, cidr_re, 2).try_cast("int")
    cidr_ok = value.rlike(cidr_re) & cidr_ip.isNotNull() & cidr_n.between(0, 32)
    block = F.pow(F.lit(2), F.lit(32) - cidr_n).cast("bigint")
    cidr_first = F.floor(cidr_ip / block).cast("bigint") * block

    range_re = r"^([^-]*)-([^-]*)$"
    lo = ipv4_to_long(F.regexp_extract(value, range_re, 1))
    hi = ipv4_to_long(F.regexp_extract(value, range_re, 2))
    range_ok = value.rlike(range_re) & lo.isNotNull() & hi.isNotNull() & (lo <= hi)

    single = ipv4_to_long(value)
    null_long = F.lit(None).cast("bigint")
    err = F.lit("TARGET_PARSE_ERROR")
    return (F.when(ttype == "cidr", F.when(F.coalesce(cidr_ok, F.lit(False)),
                                           F.struct(cidr_first.alias("first_ip"),
                                                    (cidr_first + block - 1).alias("last_ip"),
                                                    F.lit(None).cast("string").alias("error")))
                   .otherwise(F.struct(null_long.alias("first_ip"), null_long.alias("last_ip"), err.alias("error"))))
            .when(ttype == "ip_range", F.when(F.coalesce(range_ok, F.lit(False)),
                                              F.struct(lo.alias("first_ip"), hi.alias("last_ip"),
                                                       F.lit(None).cast("string").alias("error")))
                  .otherwise(F.struct(null_long.alias("first_ip"), null_long.alias("last_ip"), err.alias("error"))))
            .when(ttype == "ip", F.struct(single.alias("first_ip"), single.alias("last_ip"),
                                          F.lit(None).cast("string").alias("error")))
            .when(ttype == "hostname", F.struct(null_long.alias("first_ip"), null_long.alias("last_ip"),
                                                F.lit(None).cast("string").alias("error")))
            .otherwise(F.struct(null_long.alias("first_ip"), null_long.alias("last_ip"), err.alias("error"))))


def expand_target_ranges(winners: DataFrame) -> DataFrame:
    """One row per manifest target and per declared shard target with IPv4 bounds and size."""
    run_targets = winners.select(*RUN_KEY, F.lit(None).cast("string").alias("shard_id"),
                                 F.posexplode(F.coalesce("target_set.targets", F.array())).alias("position", "t"))
    shards = winners.select(*RUN_KEY, F.explode(F.coalesce("sharding.shards", F.array())).alias("s"))
    shard_targets = shards.select(*RUN_KEY, F.col("s.shard_id").alias("shard_id"),
                                  F.posexplode(F.coalesce("s.targets", F.array())).alias("position", "t"))
    t = run_targets.unionByName(shard_targets)
    b = _bounds(F.col("t.type"), F.col("t.value"))
    return t.select(*RUN_KEY, "shard_id", "position",
                    F.col("t.type").alias("target_type"), F.col("t.value").alias("target_value"),
                    b["first_ip"].alias("first_ip"), b["last_ip"].alias("last_ip"),
                    (b["last_ip"] - b["first_ip"] + 1).alias("size"), b["error"].alias("error"))


def out_of_scope_shard_targets(scan_shards: DataFrame, winners: DataFrame) -> DataFrame:
    """Shard targets that the run's manifest does not list exactly (type, value and labels).

    There is no CIDR containment. A dispatch with an empty list asks for all manifest
    targets; a dispatch whose run has no manifest has every target out of scope.
    """
    shards = (scan_shards
              .withColumn("tenant_ref", default_scope(F.col("tenant_ref")))
              .withColumn("zone_ref", default_scope(F.col("zone_ref")))
              .select("dispatch_id", *RUN_KEY, "shard_id",
                      F.posexplode_outer("targets").alias("position", "t"))
              .withColumn("target_key", target_json(F.col("t"))))
    runs = winners.select(*RUN_KEY, F.lit(True).alias("has_manifest"))
    keys = (winners.select(*RUN_KEY, F.explode(F.coalesce("target_set.targets", F.array())).alias("t"))
            .select(*RUN_KEY, target_json(F.col("t")).alias("target_key"))
            .distinct()
            .withColumn("listed", F.lit(True)))
    j = (shards.join(runs, RUN_KEY, "left")
               .join(keys, RUN_KEY + ["target_key"], "left"))
    out = j.filter(F.col("has_manifest").isNull() | (F.col("position").isNotNull() & F.col("listed").isNull()))
    return out.select("dispatch_id", "run_id", "shard_id", "position",
                      F.col("t.type").alias("target_type"), F.col("t.value").alias("target_value"),
                      *SCOPE)


# Reference SQL (DuckDB dialect) stating what upsert_runs returns.
CURRENT_RUNS_SQL = r"""
WITH d AS (
  SELECT
    CASE WHEN tenant_ref IS NULL OR regexp_matches(tenant_ref, '^\s*$') THEN 'default' ELSE tenant_ref END
      AS tenant_ref,
    CASE WHEN zone_ref IS NULL OR regexp_matches(zone_ref, '^\s*$') THEN 'default' ELSE zone_ref END AS zone_ref,
    run_id,
    CASE WHEN status IS NULL OR status = '' THEN 'running' ELSE status END AS status,
    started_at, ended_at, delivery_id, received_at
  FROM scan_runs WHERE run_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_ref, zone_ref, run_id
                               ORDER BY received_at DESC, delivery_id DESC) AS newest
  FROM d
)
SELECT tenant_ref, zone_ref, run_id, status, started_at, ended_at, delivery_id, received_at
FROM ranked WHERE newest = 1
"""
