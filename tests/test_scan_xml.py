"""Scanner files are split into hosts and read the way the scanner adapter reads them."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from netledger.operators import artifacts, scan_xml

# Made-up scanner output for the test; addresses come from documentation ranges.
TWO_HOSTS = """<?xml version="1.0"?>
<nmaprun scanner="nmap">
  <host>
    <status state="up" reason="syn-ack"/>
    <address addr="AA:BB:CC:00:00:01" addrtype="mac"/>
    <address addr="192.0.2.10" addrtype="ipv4"/>
    <address addr="192.0.2.11" addrtype="ipv4"/>
    <address addr="AA:BB:CC:00:00:02" addrtype="mac"/>
    <address addr="AA:BB:CC:00:00:03" addrtype="mac"/>
    <hostnames><hostname name="Web-01.Example "/><hostname name=""/><hostname name="web-01.example"/></hostnames>
    <ports>
      <port protocol="tcp" portid="22"><state state="open"/><service name="ssh" product="OpenSSH" version="9.6">
        <cpe>cpe:/a:openbsd:openssh:9.6</cpe></service></port>
      <port portid="80"><state state="unfiltered"/></port>
      <port protocol="sctp" portid="x"><state state="closed"/></port>
    </ports>
    <os><osmatch name="Linux 5.X" accuracy="90"/><osmatch name="Linux 6.X" accuracy="96"/></os>
    <times srtt="1500"/>
  </host>
  <host><status state="down" reason="no-response"/><address addr="192.0.2.20" addrtype="ipv4"/></host>
</nmaprun>
"""

ROWS = [
    ("a-two", TWO_HOSTS.encode()),
    ("a-truncated", TWO_HOSTS[:200].encode()),
    ("a-warning", (TWO_HOSTS + "\nWARNING: retransmission cap hit\n").encode()),
    ("a-empty", b""),
    ("a-nohost", b"<nmaprun></nmaprun>"),
    ("a-latin1", TWO_HOSTS.replace("Linux", "Lïnux").encode("latin-1")),
]


def _hosts(spark):
    df = spark.createDataFrame(
        [(i, "t", "z", "run-00000001", "shard-1", a, "xml", f"uri://{a}", dt.datetime(2026, 1, 1), c)
         for i, (a, c) in enumerate(ROWS)],
        "artifact_seq bigint, tenant_ref string, zone_ref string, run_id string, shard_id string, artifact_id string, "
        "payload_format string, payload_uri string, observed_at timestamp, content binary")
    return scan_xml.parse_hosts(df)


def test_file_rows_and_host_ids(spark):
    rows = {(r.artifact_id, r.host_index): r for r in scan_xml.parse_scan_hosts(_hosts(spark)).collect()}
    assert rows[("a-two", 0)].observation_id == "a-two"
    assert rows[("a-two", 1)].observation_id == "a-two-1"
    for bad in ["a-truncated", "a-warning", "a-empty", "a-latin1"]:
        assert rows[(bad, None)].readable is False
    assert rows[("a-nohost", None)].readable is True
    assert len(rows) == 7


def test_names_addresses_services_and_facts(spark):
    hosts = _hosts(spark).filter(F.col("observation_id") == "a-two")
    names = scan_xml.extract_host_names(hosts).first().names
    assert names == ["Web-01.Example ", "web-01.example"]
    addresses = scan_xml.extract_host_addresses(hosts).first().addresses
    assert [(a.ip, a.mac) for a in addresses] == [("192.0.2.10", "aa:bb:cc:00:00:03"), ("192.0.2.11", None)]
    services = scan_xml.extract_host_services(hosts).orderBy("position").collect()
    assert [(s.protocol, s.port, s.port_ok, s.state) for s in services] == [
        ("tcp", 22, True, "open"), ("tcp", 80, True, "unknown"), ("other", None, False, "closed")]
    assert (services[0].service_name, services[0].product, services[0].version) == ("ssh", "OpenSSH", "9.6")
    facts = scan_xml.extract_host_facts(hosts).first()
    assert (facts.reachable, facts.reason, facts.rtt_ms) == (True, "syn-ack", 1.5)
    assert (facts.os_name, facts.os_accuracy) == ("Linux 6.X", 96.0)
    assert facts.cpes == ["cpe:/a:openbsd:openssh:9.6"]


def test_down_host_is_kept_unreachable(spark):
    h = _hosts(spark).filter(F.col("observation_id") == "a-two-1")
    assert scan_xml.extract_host_facts(h).first().reachable is False


def test_long_blank_tail_and_many_comments_do_not_stop_other_files(spark):
    rows = [("a-tail", b"<nmaprun><host/></nmaprun>" + b"\n" * 1_000_000), ("a-two", TWO_HOSTS.encode()),
            ("a-comments", b"<nmaprun><host/></nmaprun>" + b"<!-- x -->\n" * 20_000),
            ("a-text", b"<nmaprun><host/></nmaprun>" + b"\n" * 20_000 + b"warning"),
            ("a-nan", b'<nmaprun><host><times srtt="NaN"/></host></nmaprun>')]
    files = spark.createDataFrame(rows, "artifact_id string, content binary").withColumn("payload_format", F.lit("xml"))
    hosts = scan_xml.parse_hosts(files)
    readable = {r.artifact_id: r.readable for r in hosts.collect()}
    assert readable == {"a-tail": True, "a-two": True, "a-comments": True, "a-text": False, "a-nan": True}
    facts = hosts.where("artifact_id = 'a-nan'").select(scan_xml.host_facts(F.col("host")).alias("f")).first()
    assert facts.f.rtt_ms is None


def test_marks_that_never_close_cost_no_more_than_their_length(spark):
    host = "<host><address addr='192.0.2.1' addrtype='ipv4'/></host>"
    files = [f"<nmaprun>{host}{mark * (1_000_000 // len(mark))}</nmaprun>" for mark in ("<!-- ", "<? ", "<![CDATA[ ")]
    files.append(f"<nmaprun>{host}<x><![CDATA[ <!-- no comment ]]></x></nmaprun>")
    rows = [(str(i), bytearray(text.encode()), "xml") for i, text in enumerate(files)]
    table = spark.createDataFrame(rows, "artifact_id string, content binary, payload_format string")
    started = time.monotonic()
    found = {r["artifact_id"]: r["readable"] for r in scan_xml.parse_hosts(table).collect()}
    assert found == {"0": False, "1": False, "2": False, "3": True} and time.monotonic() - started < 60


def test_files_are_dealt_evenly_before_parsing(spark):
    """Pointer rows that lie together in one partition do not send all files to one task."""
    rows = spark.range(2000).select(F.col("id").alias("artifact_seq"), F.lit(b"<nmaprun/>").alias("content"))
    pointers = rows.select("artifact_seq").coalesce(1)
    joined = artifacts.with_content(pointers, rows, tasks=16)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == 16 and max(sizes) < 250
