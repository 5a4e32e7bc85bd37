"""Session settings the inventory relies on, and where it may write."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC_CONF = "spark.sql.session.timeZone"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "netledger",
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the inventory expects (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(UTC_CONF, "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Scanner files and JSON bodies are small on the wire but costly to parse, so
        # adaptive execution may keep post-shuffle partitions down to 128 KB rather
        # than 1 MB; large inputs are coalesced to the advisory size as usual.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All times are read, hashed and rendered as UTC."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and job-owned tables.

    A cluster names it in ``spark.checkpoint.dir``. A single-machine session without that
    setting gets a new temporary folder; a cluster session without it is refused, because
    executors could not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="netledger-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_store_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run's tables."""
    return f"{checkpoint_root(spark)}/netledger/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Tables written in this block leave no shuffle files behind.

    Spark otherwise keeps them until its driver happens to collect garbage, so a job of many steps
    would hold the shuffles of all of them on disk at once. A written table is read from its own
    files, so nothing needs them again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


class Scratch:
    """Intermediate tables of one job, written to the shared folder and read back.

    Writing cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    values such as row numbers stay fixed. ``drop`` removes a table this object wrote once
    no later step reads it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = new_store_path(spark, "scratch")
        self._names: set[str] = set()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` under a name not used before and return the stored table."""
        if name in self._names:
            raise ValueError(f"scratch table {name} exists")
        self._names.add(name)
        with shuffles_dropped(self.spark):
            df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            self._names.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Store an intermediate that several branches read, so that it is computed once."""
    return Scratch(df.sparkSession).write("table", df)
