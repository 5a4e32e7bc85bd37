"""Raw scanner artifacts: pointer rows, redelivery handling and payload decoding.

Pointer rows never carry the payload bytes; the bytes are joined back by
``artifact_seq`` only where a stage needs them, so deduplication shuffles small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions.hashing import stable_hash
from netledger.operators.manifests import RUN_KEY, default_scope

ARTIFACT_KEY = ["tenant_ref", "zone_ref", "run_id", "shard_id", "artifact_id"]


def with_artifact_keys(payloads: DataFrame) -> DataFrame:
    """Defaults (shard 'shard-0', format 'xml'), content hash and the artifact id.

    A missing artifact id is derived from scope, run, shard and the content hash.
    """
    p = (payloads
         .withColumn("tenant_ref", default_scope(F.col("tenant_ref")))
         .withColumn("zone_ref", default_scope(F.col("zone_ref")))
         .withColumn("shard_id", F.coalesce("shard_id", F.lit("shard-0")))
         .withColumn("payload_format", F.coalesce("payload_format", F.lit("xml")))
         .withColumn("payload_hash", F.sha2(F.col("content"), 256)))
    return p.withColumn("artifact_id", F.coalesce(
        "artifact_id", stable_hash(F.col("tenant_ref"), F.col("zone_ref"), F.col("run_id"), F.col("shard_id"),
                                   F.col("payload_hash"))))


def keep_first_delivery(keyed: DataFrame, extra: list[str]) -> DataFrame:
    """Per artifact, the earliest delivery (ties: smaller content hash, then artifact_seq).

    An aggregate, not a window: partial aggregation collapses redeliveries before the
    shuffle, and the result does not depend on row order.
    """
    order = F.struct("delivered_at", "payload_hash", "artifact_seq")
    return (keyed.groupBy(*ARTIFACT_KEY)
                 .agg(F.min_by(F.struct("artifact_seq", *extra), order).alias("k"),
                      F.count(F.lit(1)).cast("int").alias("copies"))
                 .select(*ARTIFACT_KEY, "k.*", "copies"))


def drop_redelivered_payloads(payloads: DataFrame) -> DataFrame:
    kept = keep_first_delivery(with_artifact_keys(payloads).drop("content"), ["delivered_at"])
    return kept.select("artifact_seq", "artifact_id", "delivered_at", "copies")


def rejected_shards(out_of_scope: DataFrame) -> DataFrame:
    """Shards with any out-of-scope dispatch; their payloads are not stored."""
    return out_of_scope.select(*RUN_KEY, "shard_id").distinct()


def stage_keyed_artifacts(keyed: DataFrame, winners: DataFrame, out_of_scope: DataFrame) -> DataFrame:
    """Pointer rows of stored artifacts: accepted shards of runs with a manifest, first delivery only.

    ``keyed`` holds deliveries as ``with_artifact_keys`` gives them, without their bytes.
    """
    keyed = (keyed.join(winners.select(*RUN_KEY), RUN_KEY, "left_semi")
                  .join(rejected_shards(out_of_scope), RUN_KEY + ["shard_id"], "left_anti"))
    kept = keep_first_delivery(keyed, ["observed_at", "delivered_at", "payload_format", "payload_hash",
                                       "payload_uri", "source_kind", "source_name"])
    return kept.withColumn("parse_status", F.lit("raw_only"))


def stage_shard_artifacts(payloads: DataFrame, winners: DataFrame, out_of_scope: DataFrame) -> DataFrame:
    """``stage_keyed_artifacts`` for raw deliveries."""
    return stage_keyed_artifacts(with_artifact_keys(payloads).drop("content"), winners, out_of_scope)


def with_content(artifacts: DataFrame, payloads: DataFrame, tasks: int | None = None) -> DataFrame:
    """Attach the payload bytes to pointer rows.

    ``tasks`` deals the files evenly over so many tasks, for callers that parse them. Without it the
    join may copy all bytes to every task, and few tasks get most files, as pointer rows are small.
    """
    contents = payloads.select("artifact_seq", "content")
    if tasks is not None:
        artifacts = artifacts.repartition(tasks, "artifact_seq")
        contents = contents.repartition(tasks, "artifact_seq").hint("merge")
    return artifacts.join(contents, "artifact_seq")


def utf8_text(content: Column) -> Column:
    return F.when(F.is_valid_utf8(content.cast("string")), content.cast("string"))


def decode_run_payloads(artifacts_with_content: DataFrame, tenant_ref: str, zone_ref: str,
                        run_id: str) -> DataFrame:
    """One run's stored payloads as text; bytes that are not UTF-8 give null text."""
    a = artifacts_with_content.filter((F.col("tenant_ref") == tenant_ref) & (F.col("zone_ref") == zone_ref)
                                      & (F.col("run_id") == run_id))
    text = utf8_text(F.col("content"))
    return a.select("artifact_id", "shard_id", text.alias("payload_text"), text.isNotNull().alias("utf8_ok"))


# Reference SQL (DuckDB dialect) stating what drop_redelivered_payloads returns.
FIRST_DELIVERIES_SQL = """
WITH p AS (
  SELECT artifact_seq, tenant_ref, zone_ref, run_id, coalesce(shard_id, 'shard-0') AS shard_id, delivered_at,
    lower(sha256(content)) AS payload_hash, artifact_id
  FROM scan_payloads
),
keyed AS (
  SELECT *, coalesce(artifact_id, substr(sha256(tenant_ref || chr(10) || zone_ref || chr(10) || run_id || chr(10)
      || shard_id || chr(10) || payload_hash || chr(10)), 1, 32)) AS kept_id
  FROM p
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY tenant_ref, zone_ref, run_id, shard_id, kept_id
                       ORDER BY delivered_at, payload_hash, artifact_seq) AS pick,
    count(*) OVER (PARTITION BY tenant_ref, zone_ref, run_id, shard_id, kept_id) AS copies
  FROM keyed
)
SELECT artifact_seq, kept_id AS artifact_id, delivered_at, CAST(copies AS INTEGER) AS copies
FROM ranked WHERE pick = 1
"""
