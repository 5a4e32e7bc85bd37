"""Canonical observations: one host seen once by one source.

Scan hosts and feed records are brought to one flat shape (``OBS_COLUMNS``), cleaned,
validated, and split into valid rows and quarantine rows. Validation reports every
broken rule, not just the first, as sorted-path ``where:keyword`` strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.functions.text import is_empty, ustrip
from netledger.operators.scan_xml import host_addresses, host_facts, host_names, host_services

SERVICE_TYPE = ("array<struct<protocol:string, port:int, state:string, service_name:string, product:string, "
                "version:string, cpe:array<string>>>")
ADDRESS_TYPE = "array<struct<ip:string, mac:string>>"

OBS_COLUMNS = ["tenant_ref", "zone_ref", "observation_id", "run_id", "shard_id", "artifact_id", "artifact_seq",
               "record_id", "observed_at", "source_kind", "source_name", "names", "addresses", "services",
               "labels", "os_name", "os_accuracy", "rtt_ms", "reachable", "reason", "cpes", "raw_uri", "origin",
               "ports_ok"]

QUARANTINE_COLUMNS = ["run_id", "tenant_ref", "zone_ref", "stage", "reason_code", "errors", "payload_uri",
                      "record_json", "shard_id", "record_key"]


def scan_observations(hosts: DataFrame) -> DataFrame:
    """Raw (uncleaned) observations of the host rows of parsed scanner files."""
    h = hosts.filter(F.col("host_index").isNotNull())
    services = host_services(F.col("host"))
    facts = host_facts(F.col("host"))
    return h.select(
        "tenant_ref", "zone_ref", "observation_id", "run_id", "shard_id", "artifact_id", "artifact_seq",
        F.lit(None).cast("bigint").alias("record_id"), "observed_at",
        F.coalesce("source_kind", F.lit("network_scanner")).alias("source_kind"),
        F.coalesce("source_name", F.lit("nmap")).alias("source_name"),
        host_names(F.col("host")).alias("names"),
        host_addresses(F.col("host")).alias("addresses"),
        F.transform(services, lambda s: s.dropFields("port_ok")).alias("services"),
        F.lit(None).cast("map<string,string>").alias("labels"),
        facts["os_name"].alias("os_name"), facts["os_accuracy"].alias("os_accuracy"),
        facts["rtt_ms"].alias("rtt_ms"), facts["reachable"].alias("reachable"), facts["reason"].alias("reason"),
        facts["cpes"].alias("cpes"),
        F.col("payload_uri").alias("raw_uri"), F.lit("scan").alias("origin"),
        F.forall(services, lambda s: s["port_ok"]).alias("ports_ok"),
    )


def clean_names(names: Column) -> Column:
    """Trimmed, lower-cased, empty ones dropped; order and duplicates kept."""
    return F.filter(F.transform(F.coalesce(names, F.array().cast("array<string>")), lambda n: F.lower(ustrip(n))),
                    lambda n: n.isNotNull() & (n != ""))


def clean_addresses(addresses: Column) -> Column:
    """IP trimmed only (case kept); MAC trimmed and lower-cased, empty to null;
    entries whose IP becomes empty are dropped."""
    cleaned = F.transform(F.coalesce(addresses, F.array().cast(ADDRESS_TYPE)), lambda a: F.struct(
        ustrip(a["ip"]).alias("ip"),
        F.nullif(F.lower(ustrip(a["mac"])), F.lit("")).alias("mac")))
    return F.filter(cleaned, lambda a: a["ip"].isNull() | (a["ip"] != ""))


def canonicalize(obs: DataFrame) -> DataFrame:
    return (obs.withColumn("names", clean_names(F.col("names")))
               .withColumn("addresses", clean_addresses(F.col("addresses"))))


def _rule(cond: Column, message: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(True)), F.lit(message))


def observation_errors() -> Column:
    """Broken rules of a canonical observation; each bad address or service field counts."""
    scalar = F.array(
        _rule(F.length("observation_id") < 8, "/observation_id:minLength"),
        F.when(F.length("run_id") < 8, F.lit("/run_id:minLength")),
        _rule(F.col("tenant_ref") == "", "/tenant_ref:minLength"),
        _rule(F.col("zone_ref") == "", "/zone_ref:minLength"),
        _rule(F.col("observed_at").isNull(), "/observed_at:required"),
        _rule(~F.col("source_kind").isin(tx.SOURCE_KINDS), "/source/kind:enum"),
        _rule(is_empty(F.col("source_name")), "/source/name:minLength"),
        _rule(~F.exists(F.col("addresses"), lambda a: a["ip"].isNotNull()), "/subject/addresses:contains"),
        F.when(F.col("os_accuracy").isNotNull() & ~F.col("os_accuracy").between(0, 100),
               F.lit("/os_guess/accuracy:range")),
        F.when(F.col("rtt_ms") < 0, F.lit("/reachability/rtt_ms:minimum")),
        F.when((F.col("origin") == "scan") & is_empty(F.col("raw_uri")), F.lit("/evidence/raw_uri:minLength")),
    )
    per_address = F.flatten(F.transform(F.coalesce("addresses", F.array().cast(ADDRESS_TYPE)), lambda a, i: F.array(
        F.when(a["ip"].isNotNull() & ~a["ip"].rlike(tx.IP_PATTERN),
               F.format_string("/subject/addresses/%d/ip:pattern", i)),
        F.when(a["mac"].isNotNull() & ~a["mac"].rlike(tx.MAC_PATTERN),
               F.format_string("/subject/addresses/%d/mac:pattern", i)))))
    per_service = F.flatten(F.transform(F.coalesce("services", F.array().cast(SERVICE_TYPE)), lambda s, i: F.array(
        F.when(F.coalesce(~s["port"].between(0, 65535), F.lit(True)), F.format_string("/services/%d/port:range", i)),
        F.when(F.coalesce(~s["protocol"].isin(tx.PROTOCOLS), F.lit(True)),
               F.format_string("/services/%d/protocol:enum", i)),
        F.when(F.coalesce(~s["state"].isin(tx.PORT_STATES), F.lit(True)),
               F.format_string("/services/%d/state:enum", i)))))
    return F.array_sort(F.concat(F.array_compact(scalar), F.array_compact(per_address),
                                 F.array_compact(per_service)))


def validate(obs: DataFrame) -> DataFrame:
    """Adds ``errors``; an observation is valid when it has none."""
    return obs.withColumn("errors", observation_errors())


def validate_observations(validated: DataFrame) -> DataFrame:
    return validated.select("observation_id", "tenant_ref", "zone_ref", (F.size("errors") == 0).alias("valid"),
                            F.size("errors").alias("error_count"), "errors")


def quarantine_rows(df: DataFrame, stage: str, reason: str, errors: Column, payload_uri: Column,
                    record: Column, record_key: Column) -> DataFrame:
    return df.select(
        F.col("run_id").cast("string").alias("run_id"), "tenant_ref", "zone_ref", F.lit(stage).alias("stage"),
        F.lit(reason).alias("reason_code"), errors.alias("errors"), payload_uri.alias("payload_uri"),
        F.to_json(record).alias("record_json"), F.col("shard_id").cast("string").alias("shard_id"),
        record_key.cast("string").alias("record_key"))


def normalize_scan_hosts(hosts: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda checked: checked
                         ) -> tuple[DataFrame, DataFrame]:
    """Valid canonical observations of parsed files, and their quarantine rows.

    Each unreadable file and each file without hosts gives one quarantine row; each host
    without an IP, with a non-integer port or failing validation gives one as well.

    ``keep`` may store the checked observations before they are split, and add columns. Otherwise
    each branch works them out anew, and the filter on ``errors`` once more.
    """
    files = hosts.filter(F.col("host_index").isNull())
    file_q = quarantine_rows(
        files, "normalize_validate", tx.OBSERVATION_INVALID,
        F.array(F.when(F.col("readable"), F.lit("/host:minItems")).otherwise(F.lit("/:unreadable"))),
        F.col("payload_uri"),
        F.struct("artifact_id", "artifact_seq", "payload_format", "payload_hash"), F.col("artifact_id"))
    obs = validate(canonicalize(scan_observations(hosts)))
    obs = obs.withColumn("errors", F.when(F.col("ports_ok"), F.col("errors"))
                         .otherwise(F.array_sort(F.array_union(F.col("errors"), F.array(F.lit("/services:portid"))))))
    obs = keep(obs)
    valid = obs.filter(F.size("errors") == 0).drop("errors")
    host_q = quarantine_rows(
        obs.filter(F.size("errors") > 0), "normalize_validate", tx.OBSERVATION_INVALID, F.col("errors"),
        F.col("raw_uri"), F.struct(*OBS_COLUMNS),
        F.col("observation_id"))
    return valid, file_q.unionByName(host_q)


def normalized_summary(valid: DataFrame) -> DataFrame:
    """The published columns of normalized scan observations."""
    first = F.get(F.col("addresses"), 0)
    return valid.select("tenant_ref", "zone_ref", "run_id", "shard_id", "artifact_id", "observation_id",
                        "observed_at", "names", first["ip"].alias("ip"), first["mac"].alias("mac"),
                        F.size("addresses").alias("address_count"),
                        F.size(F.coalesce("services", F.array())).alias("service_count"))
