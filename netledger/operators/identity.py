"""Identity keys, primary key choice and stable hashed asset ids.

Keys are a long table (one row per observation, class and value) so that joins and
key statistics run as ordinary equi-joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.functions.hashing import stable_hash
from netledger.functions.text import ustrip

SCOPE = ["tenant_ref", "zone_ref"]
OBS_KEY = ["tenant_ref", "zone_ref", "observation_id"]


def key_array(names: Column, addresses: Column) -> Column:
    """Every identity key an observation carries, as struct(key_class, key_value).

    MACs and names are trimmed and lower-cased, IPs trimmed only; empty values dropped,
    duplicates kept.
    """
    addrs = F.coalesce(addresses, F.array().cast("array<struct<ip:string, mac:string>>"))
    macs = F.transform(addrs, lambda a: F.struct(F.lit("mac_address").alias("key_class"),
                                                 F.lower(ustrip(a["mac"])).alias("key_value")))
    ips = F.transform(addrs, lambda a: F.struct(F.lit("ip_address").alias("key_class"),
                                                ustrip(a["ip"]).alias("key_value")))
    hosts = F.transform(F.coalesce(names, F.array().cast("array<string>")),
                        lambda n: F.struct(F.lit("hostname").alias("key_class"), F.lower(ustrip(n)).alias("key_value")))
    return F.filter(F.concat(macs, ips, hosts), lambda k: k["key_value"].isNotNull() & (k["key_value"] != ""))


def identity_keys(observations: DataFrame) -> DataFrame:
    """One row per observation, class and value, with how often the value occurs in it."""
    k = observations.select(*OBS_KEY, F.explode(key_array(F.col("names"), F.col("addresses"))).alias("k"))
    return (k.groupBy(*OBS_KEY, F.col("k.key_class").alias("key_class"), F.col("k.key_value").alias("key_value"))
             .agg(F.count(F.lit(1)).cast("int").alias("occurrences")))


def primary_key(names: Column, addresses: Column) -> Column:
    """struct(rank, key_class, key_value) of the first class present by precedence, smallest
    value as text within it; null when the observation has no key. Computed per row,
    with no shuffle."""
    ranked = F.transform(key_array(names, addresses), lambda k: F.struct(
        tx.rank_in(k["key_class"], tx.KEY_CLASSES).alias("rank"), k["key_value"].alias("key_value"),
        k["key_class"].alias("key_class")))
    return F.array_min(F.filter(ranked, lambda k: k["rank"] < len(tx.KEY_CLASSES)))


def asset_id_of(tenant: Column, zone: Column, key_class: Column, key_value: Column) -> Column:
    prefix = (F.when(key_class == "mac_address", F.lit("mac"))
              .when(key_class == "ip_address", F.lit("ip")).otherwise(F.lit("host")))
    return stable_hash(tenant, zone, F.concat(prefix, F.lit(":"), key_value))


def with_asset_ids(observations: DataFrame) -> DataFrame:
    """Observations with key_class, key_value and asset_id; no key gives null columns."""
    pk = primary_key(F.col("names"), F.col("addresses"))
    return (observations.withColumn("_pk", pk)
            .withColumn("key_class", F.col("_pk.key_class"))
            .withColumn("key_value", F.col("_pk.key_value"))
            .withColumn("asset_id", asset_id_of(F.col("tenant_ref"), F.col("zone_ref"), F.col("key_class"),
                                                F.col("key_value")))
            .drop("_pk"))


def choose_primary_key(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("key_class").isNotNull()).select(*OBS_KEY, "key_class", "key_value")


def assign_asset_ids(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("asset_id").isNotNull()).select(*OBS_KEY, "asset_id")


def hot_identity_keys(keys: DataFrame, resolved: DataFrame) -> DataFrame:
    """Key values carried by observations of two or more distinct assets in one scope.

    Partial aggregation first reduces to distinct (key, asset) and (key, observation)
    pairs, so a reused name held by many observations never sits in one task unreduced.
    """
    j = keys.join(assign_asset_ids(resolved), OBS_KEY)
    g = j.groupBy(*SCOPE, "key_class", "key_value").agg(
        F.count_distinct("asset_id").alias("assets"), F.count_distinct("observation_id").alias("observations"))
    return g.filter(F.col("assets") >= 2)


def scope_isolation_check(resolved: DataFrame) -> DataFrame:
    """Primary keys used in two or more scopes, with how many ids they resolved to."""
    p = resolved.filter(F.col("asset_id").isNotNull())
    g = p.groupBy("key_class", "key_value").agg(
        F.count_distinct("tenant_ref", "zone_ref").alias("scopes"), F.count_distinct("asset_id").alias("asset_ids"))
    return g.filter(F.col("scopes") >= 2)
