"""Reports over the inventory: totals, exposure, change activity, scan coverage,
errors, counters, lateness and data-quality views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.functions.net import ipv4_to_long
from netledger.functions.text import ustrip
from netledger.operators.merge import ASSET_KEY, FRESHNESS_DAYS, label_sightings, service_sightings

SCOPE = ["tenant_ref", "zone_ref"]
RUN_KEY = ["tenant_ref", "zone_ref", "run_id"]


def inventory_totals(assets: DataFrame) -> DataFrame:
    """Assets, active and inactive by tenant and zone, tenant subtotals and a grand total."""
    g = assets.rollup("tenant_ref", "zone_ref").agg(
        F.count(F.lit(1)).alias("assets"), F.count_if(F.col("active")).alias("active"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, F.lit(2)).when(F.col("gid") == 1, F.lit(1)).otherwise(F.lit(0))
    return g.select(level.alias("level"), "tenant_ref", "zone_ref", "assets", "active",
                    (F.col("assets") - F.col("active")).alias("inactive"))


def exposure_surface(resolved: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Active assets whose latest sighting of a (protocol, port) says exactly 'open'."""
    s = service_sightings(resolved).filter(F.col("protocol").isNotNull() & F.col("port").isNotNull())
    latest = (s.groupBy(*ASSET_KEY, "protocol", "port")
               .agg(F.max_by("state", F.struct("observed_at", "observation_id", "position")).alias("state")))
    active = lifecycle.filter(F.col("active")).select(*ASSET_KEY)
    exposed = latest.filter(F.col("state") == "open").join(active, ASSET_KEY, "left_semi")
    return exposed.groupBy(*SCOPE, "protocol", "port").agg(F.count(F.lit(1)).alias("assets"))


def software_footprint(resolved: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Product versions behind the exposed ports of active assets, per scope.

    A port's product comes from its latest sighting that names one, so that a source which
    reports the bare port hides nothing; ports never seen with a product are left out.
    """
    latest = F.struct("observed_at", "observation_id", "position")
    s = service_sightings(resolved).filter(F.col("protocol").isNotNull() & F.col("port").isNotNull())
    ports = (s.groupBy(*ASSET_KEY, "protocol", "port")
             .agg(F.max_by("state", latest).alias("state"),
                  F.max_by(F.struct("product", "version"), F.when(F.col("product") != "", latest)).alias("software")))
    exposed = (ports.filter((F.col("state") == "open") & F.col("software").isNotNull())
               .join(lifecycle.filter("active").select(*ASSET_KEY), ASSET_KEY, "left_semi"))
    return (exposed.groupBy(*SCOPE, *ASSET_KEY[2:], "software").agg(F.count(F.lit(1)).alias("ports"))
            .groupBy(*SCOPE, F.col("software.product").alias("product"), F.col("software.version").alias("version"))
            .agg(F.count(F.lit(1)).alias("assets"), F.sum("ports").alias("services")))


def exposure_changes(resolved: DataFrame, as_of: Column) -> DataFrame:
    """Per day, the assets on which a port became or stopped being exposed.

    A port is exposed at a day's end while its latest state is 'open' and its asset is
    active. Both are turned into spans of days, whose overlaps start and end exposures; a
    span that ends where the next one starts cancels out. ``as_of`` ends the last day.
    """
    today = F.to_date(as_of)
    fresh_until = F.col("last_seen") + F.make_dt_interval(F.lit(FRESHNESS_DAYS))
    # The last day whose end, its last microsecond, is still within the freshness window.
    last_day = F.date_sub(F.to_date(fresh_until + F.expr("interval 1 microsecond")), 1)
    by_day = Window.partitionBy(*ASSET_KEY).orderBy("day")
    active = (resolved.groupBy(*ASSET_KEY, F.to_date("observed_at").alias("day"))
              .agg(F.max("observed_at").alias("last_seen"))
              .withColumn("until", F.when(fresh_until >= as_of, today)
                          .otherwise(F.least(last_day, F.date_sub(today, 1))))
              .withColumn("starts", F.coalesce(F.col("day") > F.date_add(F.lag("until").over(by_day), 1), F.lit(True)))
              .withColumn("span", F.count_if("starts").over(by_day))
              .groupBy(*ASSET_KEY, "span").agg(F.min("day").alias("active_from"), F.max("until").alias("active_to")))

    port = [*ASSET_KEY, "protocol", "port"]
    s = service_sightings(resolved).filter(F.col("protocol").isNotNull() & F.col("port").isNotNull())
    is_open = (s.groupBy(*port, F.to_date("observed_at").alias("day"))
               .agg(F.max_by("state", F.struct("observed_at", "observation_id", "position")).alias("state"))
               .withColumn("next", F.lead("day").over(Window.partitionBy(*port).orderBy("day")))
               .filter(F.col("state") == "open")
               .withColumn("open_to", F.coalesce(F.date_sub("next", 1), today)))
    exposed = (is_open.join(active, ASSET_KEY)
               .select(*port, F.greatest("day", "active_from").alias("first"),
                       F.least("open_to", "active_to").alias("last"))
               .filter(F.col("first") <= F.col("last")))
    steps = (exposed.select(*port, F.explode(F.array(
                F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
                F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step")))).alias("e"))
             .select(*port, "e.*").filter(F.col("day") <= today)
             .groupBy(*port, "day").agg(F.sum("step").alias("step")))
    daily = (steps.filter(F.col("step") != 0).groupBy(*SCOPE, "day", "protocol", "port")
             .agg(F.count_if(F.col("step") > 0).alias("opened"), F.count_if(F.col("step") < 0).alias("closed")))
    so_far = Window.partitionBy(*SCOPE, "protocol", "port").orderBy("day")
    return daily.withColumn("exposed", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def changes_over_time(changes: DataFrame) -> DataFrame:
    return (changes.groupBy(*SCOPE, F.to_date("observed_at").alias("day"), "change_type")
                   .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("asset_id").alias("assets")))


BUCKET = 65536  # /16 blocks key the range join


def scan_coverage(targets: DataFrame, scan_obs: DataFrame) -> DataFrame:
    """Per run target: declared addresses, distinct addresses seen within it, and the ratio.

    The range condition is joined through /16 buckets: a target is exploded to the
    buckets it spans (at most 65,536 for 0.0.0.0/0) and each seen address meets only the
    targets overlapping its bucket, so no run-wide all-pairs product is formed.
    """
    t = targets.filter(F.col("shard_id").isNull())
    ips = (scan_obs.select(*RUN_KEY, F.explode("addresses").alias("a"))
                   .select(*RUN_KEY, ipv4_to_long(F.col("a.ip")).alias("ip"))
                   .filter(F.col("ip").isNotNull()).distinct()
                   .withColumn("bucket", F.floor(F.col("ip") / BUCKET)))
    ranged = t.filter(F.col("first_ip").isNotNull())
    buckets = ranged.select(*RUN_KEY, "position", "first_ip", "last_ip",
                            F.explode(F.sequence(F.floor(F.col("first_ip") / BUCKET),
                                                 F.floor(F.col("last_ip") / BUCKET))).alias("bucket"))
    hits = (buckets.join(ips, RUN_KEY + ["bucket"])
                   .filter(F.col("ip").between(F.col("first_ip"), F.col("last_ip")))
                   .groupBy(*RUN_KEY, "position").agg(F.count(F.lit(1)).alias("ip_seen")))
    names = (scan_obs.select(*RUN_KEY, F.explode("names").alias("name")).distinct()
                     .withColumn("name_seen", F.lit(1)))
    out = (t.withColumn("name", F.lower(ustrip(F.col("target_value"))))
            .join(hits, RUN_KEY + ["position"], "left")
            .join(names, RUN_KEY + ["name"], "left"))
    is_host = F.col("target_type") == "hostname"
    declared = F.when(is_host & F.col("error").isNull(), F.lit(1).cast("bigint")).otherwise(F.col("size"))
    seen = (F.when(is_host & F.col("error").isNull(), F.coalesce("name_seen", F.lit(0)).cast("bigint"))
            .when(F.col("first_ip").isNotNull(), F.coalesce("ip_seen", F.lit(0)).cast("bigint")))
    return out.select(*RUN_KEY, "position", "target_type", "target_value", declared.alias("declared"),
                      seen.alias("seen"), (seen / declared).alias("ratio"))


def run_freshness_report(runs: DataFrame, targets: DataFrame, as_of: Column,
                         days: int = FRESHNESS_DAYS) -> DataFrame:
    """Per scope, the age of its newest completed run and the declared targets gone stale.

    A succeeded or partial run scans the targets it lists and every target whose addresses
    lie within one of them. Stale are targets last scanned more than ``days`` days before
    ``as_of``, or never. Runs after ``as_of`` do not count; a scope without stale targets
    keeps one row. Containment is joined through the /16 blocks that a scanned range spans.
    """
    run = runs.withColumn("run_ts", F.coalesce("ended_at", "started_at")).filter(F.col("run_ts") <= as_of)
    completed = F.when(F.col("status").isin(tx.FINAL_RUN_STATUSES), F.col("run_ts"))
    scopes = run.groupBy(*SCOPE).agg(F.max(completed).alias("newest_run_ts"))
    scanned = F.when(F.col("status").isin("succeeded", "partial") & F.col("error").isNull(), F.col("run_ts"))
    target = [*SCOPE, "target_type", "target_value"]
    declared = (targets.filter(F.col("shard_id").isNull()).join(run.select(*RUN_KEY, "status", "run_ts"), RUN_KEY)
                .groupBy(*target, "first_ip", "last_ip").agg(F.max(scanned).alias("listed")))
    ranges = (declared.filter(F.col("first_ip").isNotNull() & F.col("listed").isNotNull())
              .groupBy(*SCOPE, F.col("first_ip").alias("low"), F.col("last_ip").alias("high"))
              .agg(F.max("listed").alias("covered"))
              .withColumn("bucket", F.explode(F.sequence(F.floor(F.col("low") / BUCKET),
                                                         F.floor(F.col("high") / BUCKET)))))
    covered = (declared.filter(F.col("first_ip").isNotNull())
               .withColumn("bucket", F.floor(F.col("first_ip") / BUCKET)).join(ranges, [*SCOPE, "bucket"])
               .filter((F.col("low") <= F.col("first_ip")) & (F.col("last_ip") <= F.col("high")))
               .groupBy(*target).agg(F.max("covered").alias("covered")))
    stale = (declared.join(covered, target, "left")
             .select(*target, F.greatest("listed", "covered").alias("last_scanned"))
             .filter(F.col("last_scanned").isNull()
                     | (F.col("last_scanned") < as_of - F.make_dt_interval(F.lit(days)))))
    age = F.floor((F.unix_micros(as_of) - F.unix_micros("newest_run_ts")) / 1_000_000).cast("bigint")
    return (scopes.join(stale, SCOPE, "left")
            .select(*SCOPE, "newest_run_ts", age.alias("age_seconds"), "target_type", "target_value", "last_scanned"))


def error_summary(quarantine: DataFrame) -> DataFrame:
    g = quarantine.groupBy(*RUN_KEY, "stage", "reason_code").agg(F.count(F.lit(1)).alias("records"))
    return g.select(*RUN_KEY, "stage", "reason_code", tx.severity_of(F.col("reason_code")).alias("severity"),
                    tx.retryable_of(F.col("reason_code")).alias("retryable"), "records")


def _metric(df: DataFrame, name: str, run: Column | None, dimension: Column | None) -> DataFrame:
    run = run if run is not None else F.lit(None).cast("string")
    dimension = dimension if dimension is not None else F.lit(None).cast("string")
    return (df.groupBy(F.lit(name).alias("metric"), *SCOPE, run.alias("run_id"), dimension.alias("dimension"))
              .agg(F.count(F.lit(1)).alias("value")))


def contract_counters(scan_valid: DataFrame, scan_quarantine: DataFrame, current_assets: DataFrame,
                      changes: DataFrame, collisions: DataFrame) -> DataFrame:
    """The stage contract's counters as one long table; zero counts have no row."""
    return (_metric(scan_valid, "observations_ingested_total", F.col("run_id"), F.col("source_name"))
            .unionByName(_metric(scan_quarantine, "observations_invalid_total", F.col("run_id"),
                                 F.col("reason_code")))
            .unionByName(_metric(current_assets, "assets_current_total", None, None))
            .unionByName(_metric(changes, "asset_changes_total", F.col("run_id"), F.col("change_type")))
            .unionByName(_metric(collisions, "dedup_collisions_total", F.col("run_id"), None)))


def stage_counts(runs: DataFrame, artifacts: DataFrame, scan_valid: DataFrame, scan_quarantine: DataFrame,
                 resolved: DataFrame) -> DataFrame:
    """Per registered run with stored artifacts: written, rejected, merged and distinct assets."""
    base = runs.select(*RUN_KEY).join(artifacts.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi")
    written = scan_valid.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("normalized_written"))
    invalid = scan_quarantine.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("invalid"))
    merged = (resolved.filter(F.col("origin") == "scan").groupBy(*RUN_KEY)
              .agg(F.count(F.lit(1)).alias("assets_upserted"), F.count_distinct("asset_id").alias("distinct_assets")))
    out = base.join(written, RUN_KEY, "left").join(invalid, RUN_KEY, "left").join(merged, RUN_KEY, "left")
    return out.select(*RUN_KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                  ["normalized_written", "invalid", "assets_upserted", "distinct_assets"]])


def approx_distinct_addresses(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct IPs per scope and day (rsd 1%)."""
    a = observations.select(*SCOPE, F.to_date("observed_at").alias("day"), F.explode("addresses").alias("a"))
    return (a.filter(F.col("a.ip").isNotNull()).groupBy(*SCOPE, "day")
             .agg(F.approx_count_distinct("a.ip", rsd).alias("distinct_ips")))


def approx_rtt_quantiles(scan_obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of round-trip times (rank error 1/accuracy)."""
    r = scan_obs.filter(F.col("rtt_ms").isNotNull())
    g = r.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("hosts"),
                              F.percentile_approx("rtt_ms", [0.5, 0.95], accuracy).alias("q"))
    return g.select(*SCOPE, "hosts", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"))


def stale_assets(lifecycle: DataFrame, addresses: DataFrame) -> DataFrame:
    """Inactive assets with how long they have been silent and their most recent IP."""
    last_ip = (addresses.groupBy(*ASSET_KEY)
               .agg(F.min_by("ip", F.struct((-F.unix_micros("last_seen")).alias("recency"), "ip",
                                            F.col("mac").isNotNull().alias("has_mac"), "mac")).alias("last_ip")))
    return (lifecycle.filter(~F.col("active")).join(last_ip, ASSET_KEY, "left")
                     .select(*ASSET_KEY, "last_seen", "days_since_seen", "last_ip"))


def inventory_trend(snapshots: DataFrame, days: int = FRESHNESS_DAYS) -> DataFrame:
    """Per scope and day, the assets known, active and stale (unseen for over ``days``) at its end.

    An asset's last version of a day holds until the day of its next one. Each version only
    adds to and takes from the counts on the days where they change, so the work grows with
    the versions, not with assets times days; the daily sums are then carried forward.
    """
    day = F.to_date("valid_from")
    latest = (snapshots.groupBy(*ASSET_KEY, day.alias("day"))
              .agg(F.max_by(F.struct("active", "last_seen"), F.struct("valid_from", "run_id", "snapshot_id")).alias("v")))
    own = Window.partitionBy(*ASSET_KEY).orderBy("day")
    held = latest.select(*SCOPE, "day", "v.*", F.lead("day").over(own).alias("until"), F.lag("day").over(own).isNull().alias("new"))
    stale_from = F.greatest("day", F.to_date(F.col("last_seen") + F.make_dt_interval(F.lit(days)) + F.expr("interval 1 microsecond")))
    held = held.withColumn("stale_from", F.when(F.col("last_seen").isNotNull(), stale_from))

    def change(at: str, assets: Column, active: Column, stale: Column) -> Column:
        return F.struct(F.col(at).alias("day"), assets.alias("assets"), active.alias("active"), stale.alias("stale"))

    none, active = F.lit(0), F.coalesce(F.col("active").cast("int"), F.lit(0))
    goes_stale = (F.col("stale_from").isNotNull() & (F.col("until").isNull() | (F.col("stale_from") < F.col("until")))).cast("int")
    changes = held.select(*SCOPE, F.explode(F.array(
        change("day", F.col("new").cast("int"), active, none), change("until", none, -active, -goes_stale),
        change("stale_from", none, none, goes_stale))).alias("c")).select(*SCOPE, "c.*").filter("day is not null")
    daily = changes.groupBy(*SCOPE, "day").agg(*[F.sum(c).alias(c) for c in ("assets", "active", "stale")])
    last = snapshots.agg(F.max(day).alias("last"))  # one row
    calendar = (snapshots.groupBy(*SCOPE).agg(F.min(day).alias("first")).join(F.broadcast(last))
                .select(*SCOPE, F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.partitionBy(*SCOPE).orderBy("day")
    return calendar.join(daily, [*SCOPE, "day"], "left").select(
        *SCOPE, "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("assets", "active", "stale")])


# Reference SQL (DuckDB dialect) stating what inventory_trend returns, day by day.
INVENTORY_TREND_SQL = """
WITH days AS (
  SELECT tenant_ref, zone_ref, CAST(unnest(generate_series(
    CAST(CAST(min(valid_from) AS DATE) AS TIMESTAMP),
    (SELECT CAST(CAST(max(valid_from) AS DATE) AS TIMESTAMP) FROM asset_snapshots), INTERVAL 1 DAY)) AS DATE) AS day
  FROM asset_snapshots GROUP BY tenant_ref, zone_ref
),
ends AS (SELECT *, CAST(day AS TIMESTAMPTZ) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS day_end FROM days),
standing AS (
  SELECT d.tenant_ref, d.zone_ref, d.day, d.day_end, s.active, s.last_seen,
    row_number() OVER (PARTITION BY d.tenant_ref, d.zone_ref, d.day, s.asset_id
                       ORDER BY s.valid_from DESC, s.run_id DESC, s.snapshot_id DESC) AS newest
  FROM ends d JOIN asset_snapshots s
    ON s.tenant_ref = d.tenant_ref AND s.zone_ref = d.zone_ref AND s.valid_from <= d.day_end
)
SELECT tenant_ref, zone_ref, day, count(*) AS assets, count(*) FILTER (WHERE active) AS active,
  count(*) FILTER (WHERE last_seen < day_end - INTERVAL 30 DAY) AS stale
FROM standing WHERE newest = 1 GROUP BY tenant_ref, zone_ref, day
"""


def reconcile_cmdb(resolved: DataFrame) -> DataFrame:
    """Per asset, what the configuration database says of its addresses and what scans found.

    Each side is judged by its latest observation. Assets known from other feeds only are left out.
    """
    ips = F.array_sort(F.array_distinct(F.filter(F.transform("addresses", lambda a: a["ip"]), lambda ip: ip.isNotNull())))
    latest = F.struct("observed_at", "observation_id", ips.alias("ips"))
    sides = resolved.groupBy(*ASSET_KEY).agg(F.max(F.when(F.col("source_kind") == "cmdb", latest)).alias("cmdb"),
                                             F.max(F.when(F.col("origin") == "scan", latest)).alias("scan"))
    none = F.array().cast("array<string>")
    listed, found = F.coalesce("cmdb.ips", none), F.coalesce("scan.ips", none)
    status = (F.when(F.col("cmdb").isNull(), "unregistered").when(F.col("scan").isNull(), "unseen")
              .when(listed == found, "agrees").otherwise("differs"))
    return sides.filter("cmdb is not null or scan is not null").select(
        *ASSET_KEY, status.alias("status"), F.array_except(listed, found).alias("cmdb_only"),
        F.array_except(found, listed).alias("scan_only"), F.col("cmdb.observed_at").alias("cmdb_seen"),
        F.col("scan.observed_at").alias("scan_seen"))


def address_moves(observations: DataFrame) -> DataFrame:
    """Hardware addresses seen with more than one IP in a scope, per (mac, ip) pair."""
    a = (observations.select(*SCOPE, "observed_at", F.explode("addresses").alias("a"))
                     .filter(F.col("a.mac").isNotNull() & F.col("a.ip").isNotNull())
                     .select(*SCOPE, "observed_at", F.col("a.mac").alias("mac"), F.col("a.ip").alias("ip")))
    pairs = a.groupBy(*SCOPE, "mac", "ip").agg(F.min("observed_at").alias("first_seen"),
                                               F.max("observed_at").alias("last_seen"))
    counts = pairs.groupBy(*SCOPE, "mac").agg(F.count(F.lit(1)).alias("ips")).filter(F.col("ips") >= 2)
    return pairs.join(counts, SCOPE + ["mac"]).select(*SCOPE, "mac", "ip", "first_seen", "last_seen", "ips")


def label_conflicts(resolved: DataFrame, labels: DataFrame) -> DataFrame:
    s = label_sightings(resolved)
    g = (s.groupBy(*ASSET_KEY, "label_key")
          .agg(F.count_distinct("label_value").alias("values"), F.count_distinct("source_kind").alias("sources"))
          .filter(F.col("values") >= 2))
    return g.join(labels.select(*ASSET_KEY, "label_key", F.col("label_value").alias("winner")),
                  ASSET_KEY + ["label_key"])


def feed_only_assets(resolved: DataFrame) -> DataFrame:
    g = resolved.groupBy(*ASSET_KEY).agg(
        F.count_if(F.col("origin") == "scan").alias("scans"),
        F.array_sort(F.collect_set("source_kind")).alias("feed_kinds"),
        F.max("observed_at").alias("last_seen"))
    return g.filter(F.col("scans") == 0).select(*ASSET_KEY, "feed_kinds", "last_seen")


def late_deliveries(payloads: DataFrame, records: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Items, late items and worst lateness per source kind and day of observation."""
    p = payloads.select(F.col("source_kind").alias("source"), "observed_at",
                        (F.unix_micros("delivered_at") - F.unix_micros("observed_at")).alias("late_us"))
    body_seen = F.get_json_object("body", "$.observed_at").try_cast("timestamp")
    r = (records.select(F.col("source_kind").alias("source"), body_seen.alias("observed_at"),
                        (F.unix_micros("received_at") - F.unix_micros(body_seen)).alias("late_us"))
                .filter(F.col("observed_at").isNotNull()))
    u = p.unionByName(r)
    return (u.groupBy("source", F.to_date("observed_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("items"),
                  F.count_if(F.col("late_us") > late_seconds * 1_000_000).alias("late_items"),
                  (F.max("late_us") / 1e6).alias("max_lateness_seconds")))


def shard_retry_summary(shards: DataFrame, rejected: DataFrame) -> DataFrame:
    from netledger.operators.manifests import default_scope
    s = (shards.withColumn("tenant_ref", default_scope(F.col("tenant_ref")))
               .withColumn("zone_ref", default_scope(F.col("zone_ref"))))
    g = s.groupBy(*RUN_KEY).agg(
        F.count_distinct("shard_id").alias("shards"), F.count(F.lit(1)).alias("dispatches"),
        F.count_distinct(F.when(F.col("attempt") > 1, F.col("shard_id"))).alias("retried_shards"))
    r = rejected.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("rejected_shards"))
    return g.join(r, RUN_KEY, "left").select(*RUN_KEY, "shards", "dispatches", "retried_shards",
                                             F.coalesce("rejected_shards", F.lit(0)).cast("bigint")
                                             .alias("rejected_shards"))


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy(*SCOPE, "stage", "reason_code").agg(F.count(F.lit(1)).alias("records"))


# Reference SQL (DuckDB dialect) stating what late_deliveries returns.
LATENESS_BY_SOURCE_DAY_SQL = """
WITH items AS (
  SELECT source_kind AS source, observed_at, epoch_us(delivered_at) - epoch_us(observed_at) AS late_us
  FROM scan_payloads
  UNION ALL
  SELECT source_kind, seen, epoch_us(received_at) - epoch_us(seen)
  FROM (SELECT source_kind, received_at,
          try_cast(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.observed_at') END AS TIMESTAMPTZ)
            AS seen
        FROM source_records)
  WHERE seen IS NOT NULL
)
SELECT source, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS items,
  count(*) FILTER (WHERE late_us > 3600000000) AS late_items, max(late_us) / 1e6 AS max_lateness_seconds
FROM items GROUP BY 1, 2
"""
