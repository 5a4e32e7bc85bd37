"""Fixed vocabularies of the inventory's schemas and error taxonomy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEMA_VERSION = "1.0.0"

# Enumerations of the run manifest schema.
TRIGGER_TYPES = ["schedule", "adhoc", "api", "replay"]
TARGET_TYPES = ["cidr", "ip_range", "ip", "hostname"]
SCAN_MODES = ["tcp", "udp", "tcp_udp"]
TIMING_TEMPLATES = ["paranoid", "sneaky", "polite", "normal", "aggressive", "insane"]
SHARD_STRATEGIES = ["cidr_split", "range_chunk", "hostname_chunk", "mixed"]
RUN_STATUSES = ["running", "succeeded", "failed", "partial"]
FINAL_RUN_STATUSES = ["succeeded", "failed", "partial"]

# Enumerations of the observation and asset schemas.
SOURCE_KINDS = ["network_scanner", "cloud_api", "cmdb", "edr", "manual"]
PAYLOAD_FORMATS = ["json", "xml", "text", "unknown"]
PROTOCOLS = ["tcp", "udp", "sctp", "icmp", "other"]
PORT_STATES = ["open", "closed", "filtered", "open|filtered", "unknown"]
NAME_KINDS = ["hostname", "dns", "netbios", "fqdn", "other"]
DEVICE_TYPES = ["server", "workstation", "network_device", "iot", "printer", "unknown"]

# Address patterns of the observation schema: loose IPv4-or-IPv6 text, and a MAC.
IP_PATTERN = r"^(?:\d{1,3}\.){3}\d{1,3}$|^[0-9a-fA-F:]+$"
MAC_PATTERN = r"^[0-9a-fA-F]{2}(:[0-9a-fA-F]{2}){5}$"

# Label merge: source kinds from most to least trusted.
LABEL_SOURCE_PRIORITY = ["cmdb", "cloud_api", "edr", "network_scanner", "manual"]

# Identity key classes in primary-key precedence, with their asset-id hash prefix.
KEY_CLASSES = ["mac_address", "ip_address", "hostname"]
KEY_PREFIX = {"mac_address": "mac", "ip_address": "ip", "hostname": "host"}

# What a changed field of an asset document is about.
SEMANTIC_TYPES = ["identity", "address", "service", "attribute", "label", "state", "evidence", "other"]

# Pipeline stages and event types of the stage-event contract.
STAGES = ["orchestrate", "scan_shard", "normalize_validate", "entity_resolve_merge", "compute_changes"]
EVENT_STAGE = {
    "run.started": "orchestrate",
    "run.completed": "orchestrate",
    "shard.started": "scan_shard",
    "shard.completed": "scan_shard",
    "normalize.completed": "normalize_validate",
    "dedup.completed": "entity_resolve_merge",
    "changes.completed": "compute_changes",
}
SEVERITIES = ["debug", "info", "warning", "error", "critical"]

# Error taxonomy: code -> (severity, retryable).
ERROR_TAXONOMY = {
    "SCAN_TIMEOUT": ("warning", True),
    "SCAN_EXEC_ERROR": ("error", True),
    "RAW_ARTIFACT_WRITE_FAILED": ("error", True),
    "CHANGE_COMPUTE_FAILED": ("error", True),
    "TARGET_PARSE_ERROR": ("error", False),
    "OBSERVATION_SCHEMA_VALIDATION_FAILED": ("error", False),
    "ASSET_SCHEMA_VALIDATION_FAILED": ("error", False),
    "DEDUP_COLLISION": ("error", False),
}

# Quarantine reasons this library adds where the taxonomy names none.
MANIFEST_REJECTED = "RUN_MANIFEST_SCHEMA_VALIDATION_FAILED"
SHARD_OUT_OF_SCOPE = "SHARD_TARGETS_OUT_OF_SCOPE"
NO_IDENTITY_KEYS = "NO_IDENTITY_KEYS"
OBSERVATION_INVALID = "OBSERVATION_SCHEMA_VALIDATION_FAILED"


def _literal_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def severity_of(code: Column) -> Column:
    """Severity from the taxonomy; unlisted codes are errors."""
    m = _literal_map({k: v[0] for k, v in ERROR_TAXONOMY.items()})
    return F.coalesce(F.try_element_at(m, code), F.lit("error"))


def retryable_of(code: Column) -> Column:
    """Retryability from the taxonomy; unlisted codes are not retryable."""
    m = _literal_map({k: v[1] for k, v in ERROR_TAXONOMY.items()})
    return F.coalesce(F.try_element_at(m, code), F.lit(False))


def is_listed(code: Column) -> Column:
    return F.coalesce(code.isin(list(ERROR_TAXONOMY)), F.lit(False))


def rank_in(c: Column, ordered: list[str]) -> Column:
    """0-based position of a value in an ordered list; len(list) when absent."""
    expr = F.lit(len(ordered))
    for i in reversed(range(len(ordered))):
        expr = F.when(c == ordered[i], F.lit(i)).otherwise(expr)
    return expr
