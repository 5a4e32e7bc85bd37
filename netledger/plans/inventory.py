"""The inventory chain over one folder of raw tables.

``Inventory`` builds each stage lazily from the stage before it:

    scan_runs -> winning manifests -> registered runs
    scan_shards + manifests -> out-of-scope targets -> rejected shards
    scan_payloads -> stored artifacts -> parsed hosts -> valid scan observations
    source_records -> checked, typed, de-duplicated feed observations
    observations -> identity keys -> primary key -> hashed asset ids -> merged assets

Intermediates that feed many branches are materialized (written to the session's
checkpoint folder and read back) so each runs once per job: the validated winning
manifests and the artifact pointer rows (both small), the parsed hosts, the checked
feed records, and the observations of each kind with their errors and asset ids.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators import artifacts, feeds, identity, manifests, merge, observations, scan_xml
from netledger.operators.history import ordered_versions
from netledger.session import materialize
from netledger.sources.tables import parse_tasks, read_table

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class Inventory:
    def __init__(self, spark: SparkSession, tables_dir: str, materialize_intermediates: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self._materialize = materialize_intermediates

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._materialize else df

    def _keep_identified(self, checked: DataFrame) -> DataFrame:
        """Valid and rejected observations with their asset ids, stored before they are split."""
        return self._keep(identity.with_asset_ids(checked))

    # Runs and shards

    @cached_property
    def winners(self) -> DataFrame:
        """Winning delivery per run, defaults applied, with validation errors."""
        return self.registration[2]

    @cached_property
    def registration(self):
        """Winning manifests validated once and stored (one small row per run), then split."""
        return manifests.split_registration(self._keep(manifests.validated_winners(self.table("scan_runs"))))

    @property
    def runs(self) -> DataFrame:
        """Registered (accepted) runs."""
        return self.registration[0]

    @property
    def run_rejects(self) -> DataFrame:
        return self.registration[1]

    @cached_property
    def out_of_scope(self) -> DataFrame:
        return manifests.out_of_scope_shard_targets(self.table("scan_shards"), self.winners)

    # Artifacts and scan observations

    @cached_property
    def artifacts(self) -> DataFrame:
        return self._keep(artifacts.stage_shard_artifacts(self.table("scan_payloads"), self.winners,
                                                          self.out_of_scope))

    @cached_property
    def hosts(self) -> DataFrame:
        with_bytes = artifacts.with_content(self.artifacts, self.table("scan_payloads"), parse_tasks(self.spark))
        return self._keep(scan_xml.parse_hosts(with_bytes))

    @cached_property
    def scan_normalized(self):
        return observations.normalize_scan_hosts(self.hosts, self._keep_identified)

    @property
    def scan_valid(self) -> DataFrame:
        return self.scan_normalized[0].select(*observations.OBS_COLUMNS)

    @property
    def scan_quarantine(self) -> DataFrame:
        return self.scan_normalized[1]

    # Feed observations

    @cached_property
    def feed_checked(self) -> DataFrame:
        """Feed records checked and typed once, stored before valid and rejected rows split."""
        return self._keep(feeds.check_records(self.table("source_records")))

    @property
    def feed_passing(self) -> DataFrame:
        """Typed feed records that passed the pre-typing checks."""
        return self.feed_checked.filter(F.size("errors") == 0).drop("errors")

    @cached_property
    def feed_ingested(self):
        return feeds.ingest_source_records(self.feed_checked, self._keep_identified)

    @property
    def feed_valid(self) -> DataFrame:
        return self.feed_ingested[0].select(*observations.OBS_COLUMNS)

    @property
    def feed_quarantine(self) -> DataFrame:
        return self.feed_ingested[1]

    # Resolution

    @cached_property
    def observations(self) -> DataFrame:
        cols = observations.OBS_COLUMNS
        return self.scan_valid.select(*cols).unionByName(self.feed_valid.select(*cols))

    @cached_property
    def keyed(self) -> DataFrame:
        """All valid observations with their primary key and hashed asset id (null when keyless)."""
        return self.scan_normalized[0].unionByName(self.feed_ingested[0])

    @property
    def resolved(self) -> DataFrame:
        return self.keyed.filter(F.col("asset_id").isNotNull())

    @property
    def keyless_quarantine(self) -> DataFrame:
        k = self.keyed.filter(F.col("asset_id").isNull())
        return observations.quarantine_rows(
            k, "entity_resolve_merge", "NO_IDENTITY_KEYS", F.array(F.lit("/:identity_keys")), F.col("raw_uri"),
            F.struct("observation_id", "record_id", "artifact_id"), F.col("observation_id"))

    def resolved_as_of(self, as_of: Column) -> DataFrame:
        return self.resolved.filter(F.col("observed_at") <= as_of)

    @cached_property
    def default_as_of(self) -> dt.datetime | None:
        """The latest registered run time (end, else start): the inventory's 'now'."""
        micros = self.runs.agg(F.unix_micros(F.max(manifests.run_ts(self.runs)))).first()[0]
        return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)

    def as_of_column(self, as_of: dt.datetime | None = None) -> Column:
        t = as_of if as_of is not None else self.default_as_of
        return F.lit(t).cast("timestamp")

    def merged(self, as_of: Column) -> dict[str, DataFrame]:
        return merge.merged_parts(self.resolved_as_of(as_of), as_of)

    # Stored history

    @cached_property
    def versions(self) -> DataFrame:
        return ordered_versions(self.table("asset_snapshots"))
