"""Scanner XML: split stored files into hosts and read names, addresses, services
and host facts, the way the scanner adapter reads them.

Parsing is ``from_xml`` with an explicit schema, evaluated inside the JVM per row;
it needs no shuffle, so its parallelism is the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.operators.artifacts import utf8_text

HOST_SCHEMA = (
    "host array<struct<"
    "status: array<struct<_state:string, _reason:string>>, "
    "address: array<struct<_addr:string, _addrtype:string>>, "
    "hostnames: array<struct<hostname: array<struct<_name:string>>>>, "
    "ports: array<struct<port: array<struct<_protocol:string, _portid:string, "
    "state: array<struct<_state:string>>, "
    "service: array<struct<_name:string, _product:string, _version:string, cpe: array<string>>>>>>>, "
    "os: array<struct<osmatch: array<struct<_name:string, _accuracy:string>>>>, "
    "times: array<struct<_srtt:string>>>>, "
    "_corrupt_record string"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
}

# What may stand anywhere between elements, and one XML document without it: a document type
# at most, one root element, white space (a scanner warning appended after the root fails).
# Neither pattern repeats a group, so long runs of blanks or comments need no deep matching. What
# is never closed takes the rest of the text, so that many such marks aren't each searched to the
# end. Comment marks inside character data are text and go with it.
ASIDES = r"(?s)<!\[CDATA\[(?:.*?\]\]>|.*+)|<!--(?:.*?-->|.*+)|<\?(?:.*?\?>|.*+)"
SINGLE_ROOT = r"(?s)^\s*+(?:<!DOCTYPE[^>]*+>\s*+)?<([A-Za-z_][\w.:-]*+)(?:\s[^>]*)?(?:/>|>.*</\1\s*+>)\s*+$"

PORT_STATES_KEPT = ["open", "closed", "filtered", "open|filtered", "unknown"]


def parse_hosts(artifacts_with_content: DataFrame) -> DataFrame:
    """One row per host element of each readable file, or one row (host_index null) per file
    that is unreadable or has no host. Keeps the parsed host struct in column ``host``."""
    text = F.when((F.col("payload_format") == "xml") & (F.octet_length("content") > 0), utf8_text(F.col("content")))
    # Columns of their own, as each is costly and used more than once.
    a = (artifacts_with_content.withColumn("_text", text)
         .withColumn("_candidate", F.regexp_replace("_text", ASIDES, "").rlike(SINGLE_ROOT))
         .withColumn("_doc", F.when(F.col("_candidate"), F.from_xml("_text", HOST_SCHEMA, XML_OPTIONS)))
         .withColumn("readable", F.coalesce(F.col("_candidate") & F.col("_doc._corrupt_record").isNull(), F.lit(False))))
    hosts = F.when(F.col("readable") & (F.size(F.coalesce("_doc.host", F.array())) > 0), F.col("_doc.host"))
    out = (a.select("*", F.posexplode_outer(hosts).alias("host_index", "host"))
            .drop("_text", "_candidate", "_doc", "content"))
    obs_id = F.when(F.col("host_index") == 0, F.col("artifact_id")).otherwise(
        F.concat(F.col("artifact_id"), F.lit("-"), F.col("host_index").cast("string")))
    return out.withColumn("observation_id", F.when(F.col("host_index").isNotNull(), obs_id))


def parse_scan_hosts(hosts: DataFrame) -> DataFrame:
    return hosts.select("artifact_id", "run_id", "tenant_ref", "zone_ref", "host_index", "observation_id",
                        "readable",
                        F.when(F.col("host_index").isNotNull(),
                               F.size(F.coalesce("host.address", F.array()))).alias("address_elements"))


def host_names(host: Column) -> Column:
    """Every hostnames/hostname/@name in document order, as written; empty ones skipped."""
    nested = F.transform(F.coalesce(host["hostnames"], F.array()),
                         lambda hs: F.transform(F.coalesce(hs["hostname"], F.array()), lambda h: h["_name"]))
    return F.filter(F.flatten(nested), lambda n: n.isNotNull() & (n != ""))


def host_addresses(host: Column) -> Column:
    """IP entries in document order; each MAC (lower-cased) goes to the first IP, the last
    one after that IP winning; a MAC before any IP is lost."""
    addrs = F.filter(F.coalesce(host["address"], F.array()),
                     lambda a: a["_addr"].isNotNull() & (a["_addr"] != ""))

    def is_mac(a):
        return F.coalesce(a["_addrtype"] == "mac", F.lit(False))

    ip_pos = F.filter(F.transform(addrs, lambda a, i: F.when(~is_mac(a), i)), lambda x: x.isNotNull())
    first_ip = F.get(ip_pos, 0)
    macs_after = F.filter(F.transform(addrs, lambda a, i: F.when(is_mac(a) & (i > first_ip), F.lower(a["_addr"]))),
                          lambda x: x.isNotNull())
    last_mac = F.when(F.size(macs_after) > 0, F.element_at(macs_after, -1))
    ips = F.filter(addrs, lambda a: ~is_mac(a))
    return F.transform(ips, lambda a, i: F.struct(a["_addr"].alias("ip"),
                                                  F.when(i == 0, last_mac).alias("mac")))


def host_services(host: Column) -> Column:
    """One entry per port element, in document order, open or not."""
    ports = F.flatten(F.transform(F.coalesce(host["ports"], F.array()),
                                  lambda p: F.coalesce(p["port"], F.array())))

    def one(p):
        proto = p["_protocol"]
        portid = p["_portid"]
        state = F.get(p["state"], 0)["_state"]
        svc = F.get(p["service"], 0)
        return F.struct(
            F.when(proto.isNull(), F.lit("tcp")).when(proto.isin("tcp", "udp"), proto)
             .otherwise(F.lit("other")).alias("protocol"),
            F.when(portid.isNull(), F.lit(0)).otherwise(portid.try_cast("int")).alias("port"),
            (portid.isNull() | portid.try_cast("int").isNotNull()).alias("port_ok"),
            F.when(state.isin(PORT_STATES_KEPT), state).otherwise(F.lit("unknown")).alias("state"),
            svc["_name"].alias("service_name"),
            svc["_product"].alias("product"),
            svc["_version"].alias("version"),
            F.coalesce(F.filter(svc["cpe"], lambda c: c.isNotNull()), F.array().cast("array<string>")).alias("cpe"),
        )
    return F.transform(ports, one)


def host_facts(host: Column) -> Column:
    """Reachability, reason, round-trip time (ms), best OS guess and service CPEs."""
    status = F.get(host["status"], 0)
    srtt = F.get(host["times"], 0)["_srtt"].try_cast("double")
    matches = F.flatten(F.transform(F.coalesce(host["os"], F.array()),
                                    lambda o: F.coalesce(o["osmatch"], F.array())))
    scored = F.filter(F.transform(matches, lambda m: F.struct(m["_accuracy"].try_cast("double").alias("acc"),
                                                              m["_name"].alias("name"))),
                      lambda s: s["acc"].isNotNull() & ~F.isnan(s["acc"]))
    best = F.array_max(scored)
    cpes = F.flatten(F.transform(
        F.flatten(F.transform(F.coalesce(host["ports"], F.array()), lambda p: F.coalesce(p["port"], F.array()))),
        lambda p: F.flatten(F.transform(F.coalesce(p["service"], F.array()),
                                        lambda s: F.coalesce(s["cpe"], F.array().cast("array<string>"))))))
    return F.struct(
        F.when(status.isNotNull(), F.coalesce(status["_state"] == "up", F.lit(False))).alias("reachable"),
        status["_reason"].alias("reason"),
        F.when(~F.isnan(srtt), srtt / 1000).alias("rtt_ms"),
        best["name"].alias("os_name"),
        best["acc"].alias("os_accuracy"),
        F.array_distinct(F.filter(cpes, lambda c: c.isNotNull())).alias("cpes"),
    )


HOST_KEY = ["observation_id", "tenant_ref", "zone_ref", "run_id"]


def extract_host_names(hosts: DataFrame) -> DataFrame:
    h = hosts.filter(F.col("host_index").isNotNull())
    return h.select(*HOST_KEY, host_names(F.col("host")).alias("names"))


def extract_host_addresses(hosts: DataFrame) -> DataFrame:
    h = hosts.filter(F.col("host_index").isNotNull())
    return h.select(*HOST_KEY, host_addresses(F.col("host")).alias("addresses"))


def extract_host_services(hosts: DataFrame) -> DataFrame:
    h = hosts.filter(F.col("host_index").isNotNull())
    s = h.select(*HOST_KEY, F.posexplode(host_services(F.col("host"))).alias("position", "s"))
    return s.select(*HOST_KEY, "position", "s.protocol", "s.port", "s.port_ok", "s.state",
                    "s.service_name", "s.product", "s.version")


def extract_host_facts(hosts: DataFrame) -> DataFrame:
    h = hosts.filter(F.col("host_index").isNotNull())
    return h.select(*HOST_KEY, host_facts(F.col("host")).alias("f")).select(*HOST_KEY, "f.*")
