"""Asset history: stored versions, their validity ranges, change events and diffs.

A version is a distinct stored row ignoring ``snapshot_id`` (retry copies count once).
Versions of one asset are ordered by (valid_from, run_id) with the remaining columns
as a final tie-break, so every result is deterministic. Consecutive-version logic is
a window partitioned by asset; an asset's version count is bounded by the runs that
saw it, so no partition grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.functions.binding import let
from netledger.functions.hashing import rfc3339, stable_hash
from netledger.functions.text import ustrip

ASSET_KEY = ["tenant_ref", "zone_ref", "asset_id"]
VERSION_COLUMNS = ["tenant_ref", "zone_ref", "asset_id", "run_id", "valid_from", "first_seen", "last_seen",
                   "active", "asset_json"]
VERSION_ORDER = ["valid_from", "run_id", "first_seen", "last_seen", "active", "asset_json"]


def distinct_versions(snapshots: DataFrame) -> DataFrame:
    """Stored rows with retry copies collapsed; keeps the smallest snapshot_id and the copy count."""
    return snapshots.groupBy(*VERSION_COLUMNS).agg(F.min("snapshot_id").alias("snapshot_id"),
                                                   F.count(F.lit(1)).alias("copies"))


def _w() -> Window:
    return Window.partitionBy(*ASSET_KEY).orderBy(*VERSION_ORDER)


def ordered_versions(snapshots: DataFrame) -> DataFrame:
    """Versions with seq (1-based), valid_to and the previous version's active flag and document."""
    w = _w()
    v = distinct_versions(snapshots)
    return (v.withColumn("seq", F.row_number().over(w))
             .withColumn("valid_to", F.lead("valid_from").over(w))
             .withColumn("prev_active", F.lag("active").over(w))
             .withColumn("prev_json", F.lag("asset_json").over(w))
             .withColumn("prev_run_id", F.lag("run_id").over(w))
             .withColumn("prev_valid_from", F.lag("valid_from").over(w)))


def close_versions(versions: DataFrame) -> DataFrame:
    return versions.select(*ASSET_KEY, "run_id", "valid_from", "valid_to", "active")


def change_id_of(tenant: Column, zone: Column, asset: Column, run: Column, at: Column) -> Column:
    return stable_hash(tenant, zone, asset, run, rfc3339(at))


def change_events(versions: DataFrame) -> DataFrame:
    return versions.select(
        change_id_of(F.col("tenant_ref"), F.col("zone_ref"), F.col("asset_id"), F.col("run_id"),
                     F.col("valid_from")).alias("change_id"),
        *ASSET_KEY, "run_id", F.col("valid_from").alias("observed_at"),
        F.when(F.col("seq") == 1, F.lit("created")).otherwise(F.lit("updated")).alias("change_type"))


def _flip() -> Column:
    return (F.when((F.col("seq") > 1) & F.col("prev_active") & ~F.col("active"), F.lit("deactivated"))
             .when((F.col("seq") > 1) & ~F.col("prev_active") & F.col("active"), F.lit("reactivated")))


def lifecycle_events(versions: DataFrame) -> DataFrame:
    return (versions.withColumn("change_type", _flip()).filter(F.col("change_type").isNotNull())
                    .select(*ASSET_KEY, "run_id", F.col("valid_from").alias("observed_at"), "change_type"))


def _top_level(doc: Column) -> Column:
    return F.from_json(doc, "map<string,string>")


def changed_fields(prev_json: Column, cur_json: Column) -> Column:
    """Sorted top-level keys whose JSON values differ (one-sided keys count); null when
    either document is missing or does not parse."""
    both = F.struct(_top_level(prev_json).alias("a"), _top_level(cur_json).alias("b"),
                    (F.try_parse_json(prev_json).isNotNull() & F.try_parse_json(cur_json).isNotNull())
                    .alias("parses"))

    def diff(p: Column) -> Column:
        a, b = p["a"], p["b"]
        keys = F.array_union(F.map_keys(a), F.map_keys(b))
        differ = F.filter(keys, lambda k: (F.array_contains(F.map_keys(a), k) != F.array_contains(F.map_keys(b), k))
                          | ~F.try_element_at(a, k).eqNullSafe(F.try_element_at(b, k)))
        return F.when(p["parses"] & a.isNotNull() & b.isNotNull(), F.array_sort(differ))

    return let(both, diff)


def compute_asset_changes(versions: DataFrame) -> DataFrame:
    """One typed change per version: created, then deactivated/reactivated, else updated."""
    ctype = F.when(F.col("seq") == 1, F.lit("created")).otherwise(F.coalesce(_flip(), F.lit("updated")))
    fields = F.when(F.col("seq") == 1, F.array().cast("array<string>")).otherwise(
        changed_fields(F.col("prev_json"), F.col("asset_json")))
    return versions.select(
        change_id_of(F.col("tenant_ref"), F.col("zone_ref"), F.col("asset_id"), F.col("run_id"),
                     F.col("valid_from")).alias("change_id"),
        *ASSET_KEY, "run_id", F.col("valid_from").alias("observed_at"), ctype.alias("change_type"),
        fields.alias("changed_fields"))


def change_errors() -> Column:
    """Rules of the change-event schema that a computed change can break."""
    def rule(cond: Column, msg: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(True)), F.lit(msg))
    return F.array_compact(F.array(
        rule(F.length("change_id") < 8, "/change_id:minLength"),
        rule(F.col("tenant_ref") == "", "/tenant_ref:minLength"),
        rule(F.col("zone_ref") == "", "/zone_ref:minLength"),
        rule(F.length("asset_id") < 8, "/asset_id:minLength"),
        rule(F.length("run_id") < 8, "/run_id:minLength"),
        rule(F.col("observed_at").isNull(), "/observed_at:required"),
        rule(~F.col("change_type").isin("created", "updated", "deactivated", "reactivated"), "/change_type:enum"),
    ))


def assets_as_of(versions: DataFrame, t: Column) -> DataFrame:
    """The version of each asset valid at t: valid_from <= t < valid_to (null end open)."""
    v = versions.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return v.select(*ASSET_KEY, "run_id", "valid_from", "active", "last_seen", "asset_json", "seq")


HOLDING_DAYS = 30  # versions and sightings meet in periods of so many days


def find_address_holders(sightings: DataFrame, versions: DataFrame) -> DataFrame:
    """The stored assets that held an address at the moment it was seen.

    ``sightings`` has the scope, observation_id, ip and observed_at. An asset holds the
    addresses its document lists from valid_from until just before valid_to. Several assets
    may hold one address; a sighting without a holder keeps one row with null asset columns.
    Sightings meet only the versions valid in their own period, so an address that passes
    from asset to asset for years is not compared with all its holders.
    """
    def period(t: Column) -> Column:
        return F.floor(F.unix_seconds(t) / (86_400 * HOLDING_DAYS))

    seen = sightings.withColumn("ip", ustrip(F.col("ip"))).distinct()
    latest = seen.agg(F.max("observed_at").alias("latest"))  # one row
    held = F.from_json("asset_json", "struct<identity: struct<addresses: array<struct<ip:string>>>>")
    held = F.array_distinct(F.transform(held["identity"]["addresses"]["ip"], ustrip))
    holders = (versions.filter(_doc_parses(F.col("asset_json")))
               .select(*ASSET_KEY, "run_id", "valid_from", "valid_to", "active", F.explode(held).alias("ip"))
               .join(F.broadcast(latest), F.col("valid_from") <= F.col("latest"))
               .withColumn("period", F.explode(F.sequence(period(F.col("valid_from")), period(
                   F.least(F.coalesce("valid_to", "latest"), "latest"))))))
    s, h = seen.withColumn("period", period(F.col("observed_at"))).alias("s"), holders.alias("h")
    same = [F.col(f"s.{c}") == F.col(f"h.{c}") for c in ("tenant_ref", "zone_ref", "ip", "period")]
    valid = (F.col("h.valid_from") <= F.col("s.observed_at")) & (
        F.col("h.valid_to").isNull() | (F.col("s.observed_at") < F.col("h.valid_to")))
    return (s.join(h, [*same, valid], "left")
            .select("s.tenant_ref", "s.zone_ref", "s.observation_id", "s.ip", "s.observed_at", "h.asset_id", "h.run_id",
                    "h.valid_from", "h.active"))


def upsert_assets(versions: DataFrame) -> DataFrame:
    """Current assets: earliest first_seen, latest last_seen, last version's flag and document."""
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return (versions.groupBy(*ASSET_KEY)
                    .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                         F.max_by(F.struct("active", "asset_json"), order).alias("w"))
                    .select(*ASSET_KEY, "first_seen", "last_seen", "w.active", "w.asset_json"))


def duplicate_history_rows(snapshots: DataFrame) -> DataFrame:
    g = snapshots.groupBy(*ASSET_KEY, "valid_from").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("run_id", "first_seen", "last_seen", "active", "asset_json"))
        .alias("distinct_versions"),
        F.count_distinct("run_id").alias("runs"))
    return g.filter(F.col("copies") > 1)


PORTS_SCHEMA = "struct<services: array<struct<protocol:string, port:int>>>"


def _doc_parses(doc: Column) -> Column:
    v = F.try_parse_json(doc)
    return F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _port_set(doc: Column) -> Column:
    services = F.from_json(doc, PORTS_SCHEMA)["services"]
    return F.array_distinct(F.transform(F.coalesce(services, F.array()),
                                        lambda s: F.struct(s["protocol"].alias("protocol"), s["port"].alias("port"))))


def port_churn(versions: DataFrame) -> DataFrame:
    """Services (protocol, port) present in exactly one of two consecutive versions."""
    v = versions.filter((F.col("seq") > 1) & _doc_parses(F.col("asset_json")) & _doc_parses(F.col("prev_json")))
    cur, prev = _port_set(F.col("asset_json")), _port_set(F.col("prev_json"))
    changes = F.concat(
        F.transform(F.array_except(cur, prev), lambda p: F.struct(p["protocol"].alias("protocol"),
                                                                   p["port"].alias("port"),
                                                                   F.lit("opened").alias("change"))),
        F.transform(F.array_except(prev, cur), lambda p: F.struct(p["protocol"].alias("protocol"),
                                                                   p["port"].alias("port"),
                                                                   F.lit("closed").alias("change"))))
    return (v.select(*ASSET_KEY, "run_id", "valid_from", F.explode(changes).alias("c"))
             .select(*ASSET_KEY, "run_id", "valid_from", "c.protocol", "c.port", "c.change"))


def _vget(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def asset_document_errors(doc: Column, asset_id: Column, tenant: Column, zone: Column) -> Column:
    """Broken rules of a stored asset document (each bad list entry counts).

    The document is parsed once per row and shared by every rule.
    """
    return let(F.try_parse_json(doc), lambda v: _document_errors(v, asset_id, tenant, zone))


def _document_errors(v: Column, asset_id: Column, tenant: Column, zone: Column) -> Column:

    def rule(cond: Column, msg: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(True)), F.lit(msg))

    def missing(path: str) -> Column:
        x = _vget(v, path)
        return x.isNull() | F.is_variant_null(x)

    def text(path: str) -> Column:
        return _vget(v, path, "string")

    def is_number(x: Column) -> Column:
        t = _vtype(x)
        return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")

    names = _vget(v, "$.identity.names", "array<variant>")
    addresses = _vget(v, "$.identity.addresses", "array<variant>")
    evidence = _vget(v, "$.evidence", "array<variant>")
    empty = F.array().cast("array<variant>")

    def confidence_bad(x: Column) -> Column:
        c = _vget(x, "$.confidence")
        return c.isNotNull() & ~F.is_variant_null(c) & ~(is_number(c) & _vget(x, "$.confidence", "double")
                                                         .between(0, 1))

    scalar = F.array(
        rule(text("$.schema_version") != tx.SCHEMA_VERSION, "/schema_version:const"),
        rule(F.length(text("$.asset_id")) < 8, "/asset_id:minLength"),
        rule(F.length(text("$.tenant_ref")) < 1, "/tenant_ref:minLength"),
        rule(F.length(text("$.zone_ref")) < 1, "/zone_ref:minLength"),
        F.when(missing("$.first_seen"), F.lit("/first_seen:required")),
        F.when(missing("$.last_seen"), F.lit("/last_seen:required")),
        F.when(F.coalesce(_vtype(_vget(v, "$.active")) != "BOOLEAN", F.lit(True)), F.lit("/active:type")),
        F.when(F.coalesce(~_vtype(_vget(v, "$.identity.names")).startswith("ARRAY"), F.lit(True)),
               F.lit("/identity/names:type")),
        F.when(F.coalesce(F.size(addresses), F.lit(0)) < 1, F.lit("/identity/addresses:minItems")),
        F.when(F.coalesce(F.size(evidence), F.lit(0)) < 1, F.lit("/evidence:minItems")),
        F.when(_vget(v, "$.attributes.device_type", "string").isNotNull()
               & ~_vget(v, "$.attributes.device_type", "string").isin(tx.DEVICE_TYPES),
               F.lit("/attributes/device_type:enum")),
        F.when(confidence_bad(_vget(v, "$.attributes.os")), F.lit("/attributes/os/confidence:range")),
        F.when(~text("$.asset_id").eqNullSafe(asset_id), F.lit("/asset_id:row")),
        F.when(~text("$.tenant_ref").eqNullSafe(tenant), F.lit("/tenant_ref:row")),
        F.when(~text("$.zone_ref").eqNullSafe(zone), F.lit("/zone_ref:row")),
    )
    name_errors = F.flatten(F.transform(F.coalesce(names, empty), lambda n: F.array(
        F.when(F.coalesce(~_vget(n, "$.kind", "string").isin(tx.NAME_KINDS), F.lit(True)),
               F.lit("/identity/names/kind:enum")),
        F.when(confidence_bad(n), F.lit("/identity/names/confidence:range")))))
    address_errors = F.flatten(F.transform(F.coalesce(addresses, empty), lambda a: F.array(
        F.when(_vget(a, "$.ip", "string").isNull(), F.lit("/identity/addresses/ip:required")),
        F.when(confidence_bad(a), F.lit("/identity/addresses/confidence:range")))))
    evidence_errors = F.flatten(F.transform(F.coalesce(evidence, empty), lambda e: F.array(
        *[F.when(_vget(e, f"$.{k}", "string").isNull(), F.lit(f"/evidence/{k}:required"))
          for k in ("run_id", "observation_id", "observed_at")])))
    errors = F.concat(F.array_compact(scalar), F.array_compact(name_errors), F.array_compact(address_errors),
                      F.array_compact(evidence_errors))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return F.when(~is_object, F.array(F.lit("/:type"))).otherwise(F.array_sort(errors))


def validate_assets(snapshots: DataFrame) -> DataFrame:
    e = snapshots.select("snapshot_id", asset_document_errors(F.col("asset_json"), F.col("asset_id"),
                                                              F.col("tenant_ref"), F.col("zone_ref")).alias("errors"))
    return e.select("snapshot_id", (F.size("errors") == 0).alias("valid"), F.size("errors").alias("error_count"))


def trace_evidence(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Each evidence entry of parseable stored documents, with whether its run is registered."""
    ev = let(F.try_parse_json("asset_json"), lambda v: F.when(
        F.schema_of_variant(v).startswith("OBJECT"),
        F.try_variant_get(v, "$.evidence", "array<struct<run_id:string, observation_id:string>>")))
    e = (snapshots.select("snapshot_id", "tenant_ref", "zone_ref", F.posexplode(F.coalesce(ev, F.array()))
                          .alias("position", "e"))
                  .select("snapshot_id", "tenant_ref", "zone_ref", "position", F.col("e.run_id").alias("run_id"),
                          F.col("e.observation_id").alias("observation_id")))
    known = runs.select("tenant_ref", "zone_ref", "run_id", F.lit(True).alias("run_known"))
    return (e.join(known, ["tenant_ref", "zone_ref", "run_id"], "left")
             .select("snapshot_id", "position", "run_id", "observation_id",
                     F.coalesce("run_known", F.lit(False)).alias("run_known")))


def _pointer_escape(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


DOC_SCHEMA = (
    "struct<schema_version:string, asset_id:string, tenant_ref:string, zone_ref:string, first_seen:string, "
    "last_seen:string, active:boolean, "
    "identity:struct<names:array<struct<kind:string, value:string, first_seen:string, last_seen:string, "
    "confidence:double>>, addresses:array<struct<ip:string, mac:string, first_seen:string, last_seen:string, "
    "confidence:double>>>, "
    "services:array<struct<protocol:string, port:int, service_name:string, product:string, version:string, "
    "states:array<string>, cpe:array<string>, first_seen:string, last_seen:string>>, "
    "attributes:struct<os:struct<name:string, confidence:double>, device_type:string, vendor:string>, "
    "labels:map<string,string>, "
    "evidence:array<struct<run_id:string, shard_id:string, observation_id:string, observed_at:string, "
    "raw_uri:string>>, resolution:string>"
)


def _entries(doc: Column, fmt: str) -> Column:
    """A document as (path, JSON value, semantic type) entries."""
    d = F.from_json(doc, DOC_SCHEMA)

    def entry(path: Column, value: Column, semantic: str) -> Column:
        raw = F.regexp_extract(F.to_json(F.struct(value.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
        return F.struct(path.alias("path"), F.nullif(raw, F.lit("")).alias("raw"),
                        F.lit(semantic).alias("semantic_type"))

    scalars = [entry(F.lit(f"/{k}"), d[k], sem) for k, sem in [
        ("schema_version", "other"), ("asset_id", "other"), ("tenant_ref", "other"), ("zone_ref", "other"),
        ("first_seen", "state"), ("last_seen", "state"), ("active", "state"), ("resolution", "other")]]
    attrs = [entry(F.lit(f"/attributes/{k}"), d["attributes"][k], "attribute") for k in ("os", "device_type",
                                                                                         "vendor")]
    if fmt == "json_patch":
        lists = [entry(F.lit("/identity/names"), d["identity"]["names"], "identity"),
                 entry(F.lit("/identity/addresses"), d["identity"]["addresses"], "address"),
                 entry(F.lit("/services"), d["services"], "service"),
                 entry(F.lit("/evidence"), d["evidence"], "evidence")]
        itemized = F.array(*lists)
    else:
        itemized = F.concat(
            F.transform(F.coalesce(d["identity"]["names"], F.array()), lambda n: entry(
                F.concat(F.lit("/identity/names/"), _pointer_escape(F.coalesce(n["value"], F.lit("")))), n,
                "identity")),
            F.transform(F.coalesce(d["identity"]["addresses"], F.array()), lambda a: entry(
                F.concat(F.lit("/identity/addresses/"), _pointer_escape(F.concat_ws(
                    ",", F.coalesce(a["ip"], F.lit("")), F.coalesce(a["mac"], F.lit(""))))), a, "address")),
            F.transform(F.coalesce(d["services"], F.array()), lambda s: entry(
                F.concat(F.lit("/services/"), _pointer_escape(F.concat_ws(
                    ",", *[F.coalesce(s[k].cast("string"), F.lit("")) for k in
                           ("protocol", "port", "service_name", "product", "version")]))), s, "service")),
            F.transform(F.coalesce(d["evidence"], F.array()), lambda e: entry(
                F.concat(F.lit("/evidence/"), _pointer_escape(F.coalesce(e["observation_id"], F.lit("")))), e,
                "evidence")))
    labels = F.transform(F.map_entries(F.coalesce(d["labels"], F.create_map().cast("map<string,string>"))),
                         lambda kv: entry(F.concat(F.lit("/labels/"), _pointer_escape(kv["key"])), kv["value"],
                                          "label"))
    all_entries = F.concat(F.array(*scalars, *attrs), itemized, labels)
    return F.filter(all_entries, lambda e: e["raw"].isNotNull())


def field_diffs(versions: DataFrame, fmt: str = "field_list") -> DataFrame:
    """Per-field add, remove and replace operations between consecutive parseable versions.

    Each version is exploded to (path, value) rows and joined to the previous version's
    rows on (asset, version, path) with a full outer join: one shuffle, no pairwise
    array scans, so long evidence lists stay linear.
    """
    ok = versions.filter(_doc_parses(F.col("asset_json")))
    rows = (ok.select(*ASSET_KEY, "seq", "run_id", "valid_from", F.explode(_entries(F.col("asset_json"), fmt))
                      .alias("e"))
              .groupBy(*ASSET_KEY, "seq", "run_id", "valid_from", F.col("e.path").alias("path"))
              .agg(F.min("e.raw").alias("raw"), F.min("e.semantic_type").alias("semantic_type")))
    pairs = ok.filter(F.col("seq") > 1).filter(_doc_parses(F.col("prev_json"))).select(
        *ASSET_KEY, "seq", "run_id", "valid_from")
    cur = rows.join(pairs.select(*ASSET_KEY, "seq"), ASSET_KEY + ["seq"], "left_semi").select(
        *ASSET_KEY, "seq", "path", F.col("raw").alias("to_raw"), F.col("semantic_type").alias("to_sem"))
    prev = (rows.withColumn("seq", F.col("seq") + 1)
                .join(pairs.select(*ASSET_KEY, "seq"), ASSET_KEY + ["seq"], "left_semi")
                .select(*ASSET_KEY, "seq", "path", F.col("raw").alias("from_raw"),
                        F.col("semantic_type").alias("from_sem")))
    j = cur.join(prev, ASSET_KEY + ["seq", "path"], "full_outer")
    op = (F.when(F.col("from_raw").isNull(), F.lit("add")).when(F.col("to_raw").isNull(), F.lit("remove"))
          .when(F.col("from_raw") != F.col("to_raw"), F.lit("replace")))
    d = j.withColumn("op", op).filter(F.col("op").isNotNull())
    return (d.join(pairs, ASSET_KEY + ["seq"])
             .select(*ASSET_KEY, "run_id", "valid_from", F.lit(fmt).alias("format"), "path", "op",
                     F.col("from_raw").alias("from"), F.col("to_raw").alias("to"),
                     F.coalesce("to_sem", "from_sem").alias("semantic_type")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# history queries return; tests compare the DataFrame operators with it.

_DISTINCT_VERSIONS_SQL = """
versions AS (
  SELECT DISTINCT tenant_ref, zone_ref, asset_id, run_id, valid_from, first_seen, last_seen, active, asset_json
  FROM asset_snapshots
),
ordered AS (
  SELECT *,
    row_number() OVER w AS seq,
    lead(valid_from) OVER w AS valid_to,
    lag(active) OVER w AS prev_active
  FROM versions
  WINDOW w AS (PARTITION BY tenant_ref, zone_ref, asset_id
               ORDER BY valid_from, run_id, first_seen NULLS FIRST, last_seen NULLS FIRST, active NULLS FIRST,
                        asset_json NULLS FIRST)
)"""

CLOSED_VERSIONS_SQL = f"""
WITH {_DISTINCT_VERSIONS_SQL}
SELECT tenant_ref, zone_ref, asset_id, run_id, valid_from, valid_to, active FROM ordered
"""

_CHANGE_ID_SQL = """substr(sha256(tenant_ref || chr(10) || zone_ref || chr(10) || asset_id || chr(10) || run_id
    || chr(10) || strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') || chr(10)), 1, 32)"""

_FLIP_SQL = """CASE WHEN seq > 1 AND prev_active AND NOT active THEN 'deactivated'
       WHEN seq > 1 AND NOT prev_active AND active THEN 'reactivated' END"""

VERSION_CHANGE_EVENTS_SQL = f"""
WITH {_DISTINCT_VERSIONS_SQL}
SELECT {_CHANGE_ID_SQL} AS change_id, tenant_ref, zone_ref, asset_id, run_id, valid_from AS observed_at,
  CASE WHEN seq = 1 THEN 'created' ELSE 'updated' END AS change_type
FROM ordered
"""

LIFECYCLE_FLIPS_SQL = f"""
WITH {_DISTINCT_VERSIONS_SQL}
SELECT tenant_ref, zone_ref, asset_id, run_id, valid_from AS observed_at, {_FLIP_SQL} AS change_type
FROM ordered
WHERE {_FLIP_SQL} IS NOT NULL
"""

CURRENT_ASSETS_SQL = f"""
WITH {_DISTINCT_VERSIONS_SQL},
ranked AS (
  SELECT *,
    min(first_seen) OVER k AS all_first_seen,
    max(last_seen) OVER k AS all_last_seen,
    row_number() OVER (PARTITION BY tenant_ref, zone_ref, asset_id
                       ORDER BY seq DESC) AS newest
  FROM ordered
  WINDOW k AS (PARTITION BY tenant_ref, zone_ref, asset_id)
)
SELECT tenant_ref, zone_ref, asset_id, all_first_seen AS first_seen, all_last_seen AS last_seen, active, asset_json
FROM ranked WHERE newest = 1
"""

DUPLICATE_VERSIONS_SQL = """
WITH copies AS (
  SELECT tenant_ref, zone_ref, asset_id, valid_from, count(*) AS copies, count(DISTINCT run_id) AS runs
  FROM asset_snapshots GROUP BY tenant_ref, zone_ref, asset_id, valid_from
),
versions AS (
  SELECT tenant_ref, zone_ref, asset_id, valid_from, count(*) AS distinct_versions
  FROM (SELECT DISTINCT tenant_ref, zone_ref, asset_id, run_id, valid_from, first_seen, last_seen, active, asset_json
        FROM asset_snapshots)
  GROUP BY tenant_ref, zone_ref, asset_id, valid_from
)
SELECT c.tenant_ref, c.zone_ref, c.asset_id, c.valid_from, c.copies, v.distinct_versions, c.runs
FROM copies c JOIN versions v USING (tenant_ref, zone_ref, asset_id, valid_from)
WHERE c.copies > 1
"""

DAILY_CHANGE_COUNTS_SQL = f"""
WITH {_DISTINCT_VERSIONS_SQL},
changes AS (
  SELECT tenant_ref, zone_ref, asset_id, CAST(valid_from AT TIME ZONE 'UTC' AS DATE) AS day,
    CASE WHEN seq = 1 THEN 'created' ELSE coalesce({_FLIP_SQL}, 'updated') END AS change_type
  FROM ordered
)
SELECT tenant_ref, zone_ref, day, change_type, count(*) AS events, count(DISTINCT asset_id) AS assets
FROM changes GROUP BY tenant_ref, zone_ref, day, change_type
"""
