"""Declared schemas of the raw input tables, and a reader that applies them.

Inputs are never inferred: every table is read with its schema so that a drifted
file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netledger.session import ensure_utc

TARGET = "struct<type:string, value:string, labels:map<string,string>>"

TABLE_SCHEMAS = {
    "scan_runs": (
        "delivery_id bigint, received_at timestamp, schema_version string, run_id string, "
        "tenant_ref string, zone_ref string, "
        "trigger struct<type:string, requested_by:string, request_id:string>, "
        f"target_set struct<targets_hash:string, targets:array<{TARGET}>>, "
        "scan_profile struct<name:string, mode:string, port_spec:string, service_fingerprinting:boolean, "
        "os_fingerprinting:boolean, timing_template:string, max_runtime_seconds:int>, "
        "sharding struct<shard_count:int, strategy:string, "
        f"shards:array<struct<shard_id:string, targets:array<{TARGET}>>>>, "
        "scanner struct<name:string, version:string, arguments:array<string>>, "
        "started_at timestamp, ended_at timestamp, status string"
    ),
    "scan_shards": (
        "dispatch_id bigint, run_id string, tenant_ref string, zone_ref string, shard_id string, "
        f"targets array<{TARGET}>, dispatched_at timestamp, attempt int"
    ),
    "scan_payloads": (
        "artifact_seq bigint, run_id string, tenant_ref string, zone_ref string, shard_id string, "
        "artifact_id string, observed_at timestamp, delivered_at timestamp, source_kind string, "
        "source_name string, payload_format string, payload_uri string, content binary"
    ),
    "source_records": (
        "record_id bigint, received_at timestamp, tenant_ref string, zone_ref string, source_kind string, "
        "source_name string, device_ref string, body string"
    ),
    "asset_snapshots": (
        "snapshot_id bigint, tenant_ref string, zone_ref string, asset_id string, run_id string, "
        "valid_from timestamp, first_seen timestamp, last_seen timestamp, active boolean, asset_json string"
    ),
    "stage_events": (
        "event_seq bigint, event_id string, event_type string, emitted_at timestamp, run_id string, "
        "tenant_ref string, zone_ref string, stage string, shard_id string, payload string, "
        "errors array<struct<code:string, message:string, severity:string, retryable:boolean>>"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry heavy per-row work (XML documents, JSON bodies).
CPU_HEAVY_TABLES = ("scan_payloads", "source_records")
# Session setting: spread the rows of these tables over so many tasks before parsing them.
PARSE_TASKS_CONF = "spark.netledger.parseTasks"


def parse_tasks(spark: SparkSession) -> int:
    """Over how many tasks to deal rows that are costly to parse: as set, or enough for even loads."""
    tasks = spark.conf.get(PARSE_TASKS_CONF, None)
    return int(tasks) if tasks else max(4 * spark.sparkContext.defaultParallelism,
                                        int(spark.conf.get("spark.sql.shuffle.partitions")))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables with its declared schema.

    Files are parsed by the tasks that read them. Where a table consists of a few large row
    groups, ``spark.netledger.parseTasks`` sets how many tasks share the parsing, at the
    price of one more shuffle. Without that setting only feed records are spread, and only if
    fewer tasks would read them than can run at once; scanner files get theirs when parsed.
    """
    ensure_utc(spark)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))
    if name not in CPU_HEAVY_TABLES:
        return df
    few = name == "source_records" and df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    return df.repartition(parse_tasks(spark)) if few or spark.conf.get(PARSE_TASKS_CONF, None) else df
