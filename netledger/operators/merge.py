"""Merging resolved observations into assets.

Every merge rule is an order-independent aggregate keyed by (tenant_ref, zone_ref,
asset_id[, item key]): min/max for sighting times, sets for states and CPEs, and
max_by over a full ordering for "winner" rules (labels, OS). Aggregates partially
combine before the shuffle, so a hot asset (one device holding a large share of all
records) is reduced on the map side instead of landing whole in one task. Because the
rules are associative, merging runs one at a time gives the same rows as merging all
at once, which is what the incremental update relies on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.functions.text import ustrip

ASSET_KEY = ["tenant_ref", "zone_ref", "asset_id"]
FRESHNESS_DAYS = 30


def seen() -> list[Column]:
    """When an item was first and last seen, and the observation that saw it last."""
    return [F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"),
            F.max_by("observation_id", F.struct("observed_at", "observation_id")).alias("last_observation")]


def merge_names(resolved: DataFrame, key: list[str] = ASSET_KEY) -> DataFrame:
    n = resolved.select(*key, "observation_id", "observed_at", F.explode(F.array_distinct("names")).alias("value"))
    return (n.groupBy(*key, "value")
             .agg(*seen())
             .select(*key, F.lit("hostname").alias("kind"), "value", "first_seen", "last_seen",
                     "last_observation", F.lit(0.5).alias("confidence")))


def merge_addresses(resolved: DataFrame, key: list[str] = ASSET_KEY) -> DataFrame:
    a = resolved.select(*key, "observation_id", "observed_at",
                        F.explode(F.array_distinct("addresses")).alias("a"))
    a = a.filter(F.col("a.ip").isNotNull())
    return (a.groupBy(*key, F.col("a.ip").alias("ip"), F.col("a.mac").alias("mac"))
             .agg(*seen())
             .withColumn("confidence", F.lit(0.7)))


SERVICE_KEY = ["protocol", "port", "service_name", "product", "version"]


def service_sightings(resolved: DataFrame, key: list[str] = ASSET_KEY) -> DataFrame:
    """One row per service entry of each observation, with its position."""
    s = resolved.select(*key, "observation_id", "observed_at",
                        F.posexplode(F.coalesce("services", F.array())).alias("position", "s"))
    return s.select(*key, "observation_id", "observed_at", "position",
                    *[F.col(f"s.{c}").alias(c) for c in SERVICE_KEY], F.col("s.state").alias("state"),
                    F.col("s.cpe").alias("cpe"))


def merge_services(resolved: DataFrame, key: list[str] = ASSET_KEY) -> DataFrame:
    s = service_sightings(resolved, key).filter(F.col("protocol").isNotNull() & F.col("port").isNotNull())
    return (s.groupBy(*key, *SERVICE_KEY)
             .agg(*seen(),
                  F.array_sort(F.collect_set("state")).alias("states"),
                  F.collect_set(F.coalesce("cpe", F.array().cast("array<string>"))).alias("_cpes"))
             .withColumn("cpes", F.array_sort(F.array_distinct(F.flatten("_cpes"))))
             .drop("_cpes"))


def merge_evidence(resolved: DataFrame) -> DataFrame:
    return (resolved.groupBy(*ASSET_KEY, "observation_id")
                    .agg(F.min("observed_at").alias("observed_at"), F.min("run_id").alias("run_id"),
                         F.min("shard_id").alias("shard_id"), F.min("raw_uri").alias("raw_uri")))


def label_sightings(resolved: DataFrame, key: list[str] = ASSET_KEY) -> DataFrame:
    """Label entries of observations, values trimmed, empty values dropped."""
    e = resolved.select(*key, "observation_id", "observed_at", "source_kind",
                        F.explode(F.coalesce("labels", F.create_map().cast("map<string,string>")))
                        .alias("label_key", "raw_value"))
    e = e.withColumn("label_value", ustrip(F.col("raw_value")))
    return e.filter(F.col("label_value").isNotNull() & (F.col("label_value") != "")).drop("raw_value")


def label_order() -> Column:
    """Most trusted source first, then the latest write, then the greatest observation id."""
    return F.struct((-tx.rank_in(F.col("source_kind"), tx.LABEL_SOURCE_PRIORITY)).alias("trust"),
                    F.col("observed_at"), F.col("observation_id"))


def merge_labels(resolved: DataFrame, key: list[str] = ASSET_KEY) -> DataFrame:
    s = label_sightings(resolved, key)
    return (s.groupBy(*key, "label_key")
             .agg(F.max_by(F.struct("label_value", "source_kind", "observed_at", "observation_id"),
                           label_order()).alias("w"))
             .select(*key, "label_key", "w.*"))


def merge_os(resolved: DataFrame, key: list[str] = ASSET_KEY) -> DataFrame:
    c = resolved.filter(F.col("os_name").isNotNull() & F.col("os_accuracy").isNotNull()).select(
        *key, "os_name", (F.col("os_accuracy") / 100).alias("confidence"), "observed_at", "observation_id")
    return (c.groupBy(*key)
             .agg(F.max_by(F.struct("os_name", "confidence", "observation_id", "observed_at"),
                           F.struct("confidence", "observed_at", "observation_id")).alias("w"))
             .select(*key, "w.*"))


def lifecycle(first_seen: Column, last_seen: Column, as_of: Column, days: int = FRESHNESS_DAYS):
    active = last_seen >= as_of - F.make_dt_interval(F.lit(days))
    silent = F.floor((F.unix_micros(as_of) - F.unix_micros(last_seen)) / F.lit(86_400_000_000)).cast("int")
    return active, silent


def asset_lifecycle(resolved: DataFrame, as_of: Column, days: int = FRESHNESS_DAYS) -> DataFrame:
    g = resolved.groupBy(*ASSET_KEY).agg(F.min("observed_at").alias("first_seen"),
                                         F.max("observed_at").alias("last_seen"))
    active, silent = lifecycle(F.col("first_seen"), F.col("last_seen"), as_of, days)
    return g.select(*ASSET_KEY, "first_seen", "last_seen", active.alias("active"),
                    silent.alias("days_since_seen"))


def merged_parts(resolved: DataFrame, as_of: Column) -> dict[str, DataFrame]:
    """The narrow merge-state tables of a set of resolved observations."""
    return {
        "lifecycle": asset_lifecycle(resolved, as_of),
        "names": merge_names(resolved),
        "addresses": merge_addresses(resolved),
        "services": merge_services(resolved),
        "evidence": merge_evidence(resolved),
        "labels": merge_labels(resolved),
        "os": merge_os(resolved),
    }


def asset_summary(parts: dict[str, DataFrame]) -> DataFrame:
    """One row per asset with lifecycle, item counts and the winning OS name.

    Every part is already grouped by the asset key, so the joins reuse that partitioning.
    """
    def count_of(name: str, alias: str) -> DataFrame:
        return parts[name].groupBy(*ASSET_KEY).agg(F.count(F.lit(1)).cast("int").alias(alias))

    out = parts["lifecycle"].drop("days_since_seen")
    for name, alias in [("names", "name_count"), ("addresses", "address_count"), ("services", "service_count"),
                        ("evidence", "evidence_count"), ("labels", "label_count")]:
        out = out.join(count_of(name, alias), ASSET_KEY, "left")
    out = out.join(parts["os"].select(*ASSET_KEY, "os_name"), ASSET_KEY, "left")
    return out.select(*ASSET_KEY, "first_seen", "last_seen", "active",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in
                        ["name_count", "address_count", "service_count", "evidence_count", "label_count"]],
                      "os_name")


def _nested(part: DataFrame, item: Column, alias: str, order: list[str],
            key: list[str] = ASSET_KEY) -> DataFrame:
    return (part.groupBy(*key)
                .agg(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], item.alias("v"))))
                     .alias("_items"))
                .select(*key, F.transform("_items", lambda x: x["v"]).alias(alias)))


#: Listed items of a document: their fields, and the columns that identify and order them.
ITEMS = {
    "names": (["kind", "value", "first_seen", "last_seen", "confidence"], ["value"]),
    "addresses": (["ip", "mac", "first_seen", "last_seen", "confidence"], ["ip", "mac"]),
    "services": (["protocol", "port", "states", "service_name", "product", "version", "cpe", "first_seen", "last_seen"],
                 SERVICE_KEY),
}


def cited_evidence() -> Column:
    return F.struct(feed_or_run(F.col("run_id"), F.col("observed_at")).alias("run_id"), "shard_id", "observation_id", "observed_at",
                    "raw_uri")


def assemble_assets(parts: dict[str, DataFrame], strategy: str = "deterministic_rules",
                    primary: DataFrame | None = None, key: list[str] = ASSET_KEY) -> DataFrame:
    """One nested asset document per asset from the narrow merge-state tables.

    Lists are sorted by their merge keys, so a document does not depend on input order.
    A document cites as evidence the observations that last saw its names, addresses and
    services and those its labels and OS come from. Its size therefore depends on the
    asset's distinct items, not its sightings; the evidence table lists every sighting.
    ``key`` may add columns to the asset key, such as a version number: parts other than
    evidence then hold the asset's items at each version, and each version gets a document.
    """
    named = parts | {"services": parts["services"].withColumnRenamed("cpes", "cpe")}
    names, addresses, services = [_nested(named[name], F.struct(*item), name, order, key) for name, (item, order) in ITEMS.items()]
    cited = [parts[p].select(*key, F.col("last_observation").alias("observation_id"))
             for p in ("names", "addresses", "services")]
    cited += [parts[p].select(*key, "observation_id") for p in ("labels", "os")]
    behind = parts["evidence"].join(reduce(DataFrame.union, cited).distinct(), [*ASSET_KEY, "observation_id"])
    evidence = _nested(behind, cited_evidence(), "evidence", ["observed_at", "observation_id"], key)
    labels = (parts["labels"].groupBy(*key)
              .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("label_key", "label_value"))))
                   .alias("labels")))
    os = parts["os"].select(*key, F.struct(F.col("os_name").alias("name"), "confidence").alias("os"))
    doc = (parts["lifecycle"].drop("days_since_seen")
           .join(names, key, "left").join(addresses, key, "left")
           .join(services, key, "left").join(evidence, key, "left")
           .join(labels, key, "left").join(os, key, "left"))
    if primary is not None:
        doc = doc.join(primary, ASSET_KEY, "left")
    else:
        doc = doc.withColumn("primary_key", F.lit(None).cast("string"))
    return asset_documents(doc, strategy, key)


def asset_documents(doc: DataFrame, strategy: str = "deterministic_rules", key: list[str] = ASSET_KEY) -> DataFrame:
    """Nested documents from rows that hold an asset's sorted items; null stands for no items."""
    return doc.select(
        F.lit(tx.SCHEMA_VERSION).alias("schema_version"), *key, "first_seen", "last_seen", "active",
        F.struct(F.coalesce("names", F.array()).alias("names"),
                 F.coalesce("addresses", F.array()).alias("addresses")).alias("identity"),
        F.coalesce("services", F.array()).alias("services"),
        F.struct("os", F.lit(None).cast("string").alias("device_type"),
                 F.lit(None).cast("string").alias("vendor")).alias("attributes"),
        F.coalesce("labels", F.create_map().cast("map<string,string>")).alias("labels"),
        F.coalesce("evidence", F.array()).alias("evidence"),
        F.struct(F.lit(strategy).alias("strategy"), F.col("primary_key"),
                 F.array().cast("array<string>").alias("explanations")).alias("resolution"),
    )


def feed_or_run(run_id: Column, observed_at: Column) -> Column:
    """The run an observation cites; feed records belong to none and cite their UTC day instead."""
    return F.coalesce(run_id, F.concat(F.lit("feed-"), F.date_format(observed_at, "yyyyMMdd")))


def asset_contents(parts: dict[str, DataFrame]) -> DataFrame:
    """What the merge-state tables hold, as one typed row per asset.

    Every list is sorted by its fields in order, nulls first, and empty where an asset has no
    such item. Unlike a document, ``evidence`` lists every observation behind the asset.
    """
    seen_at = ["first_seen", "last_seen"]
    items = {
        "names": F.struct("kind", "value", *seen_at, "confidence"),
        "addresses": F.struct("ip", "mac", *seen_at, "confidence"),
        "services": F.struct(*SERVICE_KEY, "states", "cpes", *seen_at),
        "labels": F.struct(F.col("label_key").alias("key"), F.col("label_value").alias("value")),
        "evidence": F.struct("observation_id", "observed_at",
                             feed_or_run(F.col("run_id"), F.col("observed_at")).alias("run_id")),
    }
    out = parts["lifecycle"].select(*ASSET_KEY)
    for name, item in items.items():
        out = out.join(parts[name].groupBy(*ASSET_KEY).agg(F.sort_array(F.collect_list(item)).alias(name)), ASSET_KEY, "left")
    os = parts["os"].select(*ASSET_KEY, "os_name", F.col("confidence").alias("os_confidence"))
    return out.join(os, ASSET_KEY, "left").select(
        *ASSET_KEY, *[F.coalesce(name, F.array()).alias(name) for name in ("names", "addresses", "services", "labels")],
        "os_name", "os_confidence", F.coalesce("evidence", F.array()).alias("evidence"))


def primary_keys_of_assets(resolved: DataFrame) -> DataFrame:
    """The primary key text ('mac:...', 'ip:...', 'host:...') each asset id was hashed from."""
    prefix = (F.when(F.col("key_class") == "mac_address", F.lit("mac"))
              .when(F.col("key_class") == "ip_address", F.lit("ip")).otherwise(F.lit("host")))
    return (resolved.groupBy(*ASSET_KEY)
                    .agg(F.min(F.concat(prefix, F.lit(":"), F.col("key_value"))).alias("primary_key")))


def document_text(assets: DataFrame, key: list[str] = ASSET_KEY) -> Column:
    """A nested document as JSON text, absent values omitted and keys sorted."""
    from netledger.functions.jsonfmt import canonical_json
    doc = F.struct(*[F.col(c) for c in assets.columns if c in ASSET_KEY or c not in key])
    return canonical_json(doc, assets.select(doc.alias("d")).schema["d"].dataType)


def export_asset_documents(assets: DataFrame, key: list[str] = ASSET_KEY) -> DataFrame:
    """Asset documents as JSON text with absent values omitted and keys sorted."""
    return assets.select(*key, document_text(assets, key).alias("asset_json"))


def fold_parts(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Merge two sets of merge-state tables with the same rules as the merge itself.

    Every rule is associative and idempotent (min, max, set union, max_by over a full
    ordering, distinct evidence), so folding new sightings into stored state gives the
    same rows as merging everything at once, and folding the same sightings twice
    changes nothing.
    """
    def u(name: str) -> DataFrame:
        return old[name].unionByName(new[name].select(*old[name].columns))

    life = u("lifecycle").groupBy(*ASSET_KEY).agg(F.min("first_seen").alias("first_seen"),
                                                  F.max("last_seen").alias("last_seen"))
    seen_again = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                  F.max_by("last_observation", F.struct("last_seen", "last_observation")).alias("last_observation")]
    names = (u("names").groupBy(*ASSET_KEY, "kind", "value")
             .agg(*seen_again,
                  F.max("confidence").alias("confidence")))
    addresses = (u("addresses").groupBy(*ASSET_KEY, "ip", "mac")
                 .agg(*seen_again,
                      F.max("confidence").alias("confidence")))
    services = (u("services").groupBy(*ASSET_KEY, *SERVICE_KEY)
                .agg(*seen_again,
                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("states")))).alias("states"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("cpes")))).alias("cpes")))
    evidence = (u("evidence").groupBy(*ASSET_KEY, "observation_id")
                .agg(F.min("observed_at").alias("observed_at"), F.min("run_id").alias("run_id"),
                     F.min("shard_id").alias("shard_id"), F.min("raw_uri").alias("raw_uri")))
    labels = (u("labels").groupBy(*ASSET_KEY, "label_key")
              .agg(F.max_by(F.struct("label_value", "source_kind", "observed_at", "observation_id"),
                            label_order()).alias("w"))
              .select(*ASSET_KEY, "label_key", "w.*"))
    os = (u("os").groupBy(*ASSET_KEY)
          .agg(F.max_by(F.struct("os_name", "confidence", "observation_id", "observed_at"),
                        F.struct("confidence", "observed_at", "observation_id")).alias("w"))
          .select(*ASSET_KEY, "w.*"))
    return {"lifecycle": life, "names": names, "addresses": addresses, "services": services,
            "evidence": evidence, "labels": labels, "os": os}


def with_activity(lifecycle_state: DataFrame, as_of: Column, days: int = FRESHNESS_DAYS) -> DataFrame:
    """Lifecycle state with active and days_since_seen evaluated at as_of."""
    active, silent = lifecycle(F.col("first_seen"), F.col("last_seen"), as_of, days)
    return lifecycle_state.select(*ASSET_KEY, "first_seen", "last_seen", active.alias("active"),
                                  silent.alias("days_since_seen"))
