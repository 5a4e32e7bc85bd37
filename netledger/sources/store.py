"""The inventory's table store: Parquet folders under one root.

Plain Parquet has no MERGE or UPDATE, so two write patterns cover every table:

* ``write_partitions``: append-style logs (history, changes, quarantine, observations) are
  keyed by scope and run (and stage or shard). Each write adds one folder, and a key's rows are
  those of the last write that produced it, so a retry replaces its own output. The number
  of folders grows with writes, not with keys: logs of very many runs stay cheap to list.
* ``publish``: current-state tables (runs, assets) are written whole into a new
  snapshot folder, and a small pointer naming that snapshot is written last; readers
  follow the pointer, so a half-written snapshot is never visible.

No write changes files of an earlier one, so tables read before a retry keep their rows.
Every table's schema is stored beside it and applied on reading: keys keep their types (a run
called 0012 stays text), and a table without rows can be read.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from netledger.session import shuffles_dropped

#: Numbers the folders of a table's writes.
WRITE = "_write"


def clustered(df: DataFrame, key: list[str]) -> DataFrame:
    """Lay each key's rows side by side in few files, so that reading some keys skips the rest.

    The rebalance hint lets adaptive execution split a hot key over several tasks and merge
    small ones, so file counts and task sizes both stay bounded.
    """
    return df.hint("rebalance", *key).sortWithinPartitions(*key)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _declare(self, table: str, schema: StructType) -> None:
        text = self.spark.range(1).select(F.lit(schema.json()).alias("value"))
        text.coalesce(1).write.mode("overwrite").text(self.path(f"_schemas/{table}"))

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(json.loads(self.spark.read.text(self.path(f"_schemas/{table}")).first()["value"]))

    def _writes(self, table: str, mark: str = "") -> list[int]:
        """Numbers of a table's writes; with the ``_SUCCESS`` mark, of those that were finished."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}/{WRITE}=*{mark}")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(int(str(f.getPath()).split(f"/{WRITE}=")[-1].split("/")[0]) for f in found)

    def write_partitions(self, df: DataFrame, table: str, key: list[str]) -> DataFrame:
        """Write rows so that rerunning replaces exactly the keys it produces."""
        number = max(self._writes(table), default=0) + 1
        self._declare(table, df.schema)
        self._declare(f"{table}.key", df.select(*key).schema)
        with shuffles_dropped(self.spark):
            (clustered(df, key).write.mode("errorifexists")
               .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
               .parquet(f"{self.path(table)}/{WRITE}={number}"))
        return self._read(table, df.schema, key)

    def read_last_write(self, table: str) -> DataFrame:
        """The rows that the last finished ``write_partitions`` brought, and no earlier ones."""
        return self.spark.read.schema(self.schema(table)).parquet(
            f"{self.path(table)}/{WRITE}={self._writes(table, '/_SUCCESS')[-1]}")

    def read(self, table: str) -> DataFrame:
        return self._read(table, self.schema(table), self.schema(f"{table}.key").names)

    def _read(self, table: str, schema: StructType, key: list[str]) -> DataFrame:
        writes = self._writes(table, "/_SUCCESS")
        paths = [f"{self.path(table)}/{WRITE}={n}" for n in writes]
        if len(paths) == 1:
            return self.spark.read.schema(schema).parquet(*paths)
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema, StructField(WRITE, LongType())])).option(
            "basePath", self.path(table)).parquet(*paths)
        # Rows of the first write are never the reason that another write's rows are outdated.
        last = (rows.filter(F.col(WRITE) > writes[0]).groupBy(*[F.col(c).alias(f"_key_{c}") for c in key])
                .agg(F.max(WRITE).alias("_last")))
        same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key]
        return rows.join(last, [*same, F.col(WRITE) < F.col("_last")], "left_anti").select(*schema.names)

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Write a new snapshot of a current-state table, then point readers at it."""
        snapshot = uuid.uuid4().hex
        self._declare(table, df.schema)
        with shuffles_dropped(self.spark):
            df.write.mode("errorifexists").parquet(f"{self.path(table)}/_snapshots/{snapshot}")
        pointer = self.spark.range(1).select(F.lit(snapshot).alias("snapshot"))
        pointer.coalesce(1).write.mode("overwrite").json(f"{self.path(table)}/_current")
        return self.spark.read.schema(df.schema).parquet(f"{self.path(table)}/_snapshots/{snapshot}")

    def publish_all(self, frames: dict[str, DataFrame], prefix: str) -> dict[str, DataFrame]:
        """Publish independent tables as concurrent Spark jobs.

        Each table is its own job; submitting them from separate threads lets the
        scheduler run their stages side by side instead of leaving the cluster idle
        between small jobs.
        """
        # The session's setting is changed once around all threads, so none restores it under another.
        with shuffles_dropped(self.spark), ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            futures = {name: pool.submit(self.publish, df, f"{prefix}/{name}") for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def current_snapshot(self, table: str) -> str | None:
        if not self.exists(f"{table}/_current"):
            return None
        row = self.spark.read.json(f"{self.path(table)}/_current").first()
        return None if row is None else row["snapshot"]

    def read_current(self, table: str) -> DataFrame:
        snapshot = self.current_snapshot(table)
        if snapshot is None:
            raise FileNotFoundError(f"table {table} has no published snapshot under {self.root}")
        return self.spark.read.schema(self.schema(table)).parquet(f"{self.path(table)}/_snapshots/{snapshot}")
