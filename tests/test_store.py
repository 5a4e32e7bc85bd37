"""Stored tables keep their types, their scopes apart, and can be empty."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from netledger.operators import observations
from netledger.plans import pipeline
from netledger.plans.inventory import Inventory
from netledger.session import SHUFFLE_CLEANUP_CONF, materialize
from netledger.sources.store import TableStore
from netledger.sources.tables import TABLE_SCHEMAS, table_path

KEY = ["tenant_ref", "zone_ref", "run_id"]


def test_run_ids_of_digits_stay_text_and_tenants_stay_apart(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    schema = "tenant_ref string, zone_ref string, run_id string, n int"
    store.write_partitions(spark.createDataFrame([("a", "z", "0012", 1)], schema), "log", KEY)
    store.write_partitions(spark.createDataFrame([("b", "z", "0012", 2)], schema), "log", KEY)
    store.write_partitions(spark.createDataFrame([("b", "z", "0012", 3)], schema), "log", KEY)
    assert sorted(map(tuple, store.read("log").collect())) == [("a", "z", "0012", 1), ("b", "z", "0012", 3)]


def test_empty_tables_can_be_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "run_id string, n int")
    store.write_partitions(empty, "log", ["run_id"])
    store.publish(empty, "current")
    assert store.read("log").collect() == store.read_current("current").collect() == []


def test_staging_again_after_a_half_done_write_adds_nothing(spark, data_root, tmp_path):
    inv = Inventory(spark, f"{data_root}/sf0.001")
    done, broken = TableStore(spark, str(tmp_path / "done")), TableStore(spark, str(tmp_path / "broken"))
    pointers = pipeline.stage_artifacts_job(inv, done).count()
    # The payload bytes were written, the pointer rows were not.
    broken.write_partitions(done.read("raw_payloads"), "raw_payloads", [*KEY, "shard_id"])
    for _ in range(2):
        assert pipeline.stage_artifacts_job(inv, broken).count() == pointers
        assert broken.read("raw_payloads").count() == pointers


def test_a_retry_without_rejects_clears_the_old_ones(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    runs = spark.createDataFrame([("t", "z", "run-1"), ("t", "z", "run-2")], "tenant_ref string, zone_ref string, run_id string")

    def rejects(*ids, stage="normalize_validate"):
        rows = runs.filter(runs.run_id.isin(*ids)).withColumn("shard_id", F.lit(None).cast("string"))
        return observations.quarantine_rows(rows, stage, "OBSERVATION_SCHEMA_VALIDATION_FAILED", F.array(F.lit("/x")),
                                            F.lit(None).cast("string"), F.struct("run_id"), F.col("run_id"))

    def stored():
        return sorted((r["stage"], r["run_id"]) for r in pipeline.read_quarantine(store).collect())

    pipeline.write_quarantine(store, rejects("run-1", stage="other"))
    pipeline.write_quarantine(store, rejects("run-1", "run-2"), runs)
    assert stored() == [("normalize_validate", "run-1"), ("normalize_validate", "run-2"), ("other", "run-1")]
    for _ in range(2):
        pipeline.write_quarantine(store, rejects("none"), runs.filter("run_id = 'run-1'"))
        assert stored() == [("normalize_validate", "run-2"), ("other", "run-1")]
    pipeline.write_quarantine(store, rejects("run-1"), runs)
    assert stored() == [("normalize_validate", "run-1"), ("other", "run-1")]


def test_folders_grow_with_writes_and_not_with_runs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    runs = spark.range(40).select(F.col("id").cast("string").alias("run_id"), F.lit(None).cast("string").alias("shard_id"), F.lit(1).alias("n"))
    before = store.write_partitions(runs, "log", ["run_id", "shard_id"])
    store.write_partitions(runs.filter("run_id < 3").withColumn("n", F.lit(2)), "log", ["run_id", "shard_id"])
    assert len([p for p in (tmp_path / "log").rglob("*") if p.is_dir()]) == 2
    assert sorted((int(r["run_id"]), r["n"]) for r in store.read("log").collect()) == [(i, 2 if i < 3 else 1) for i in range(40)]
    assert before.filter("n = 1").count() == 40


def test_a_write_leaves_no_shuffle_files_and_no_changed_setting(spark, tmp_path):
    store, before = TableStore(spark, str(tmp_path)), spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n"))
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {f.name() for f in iterate(blocks.getAllBlocks()) if f.name().startswith("shuffle_")}

    def iterate(seq):
        return (seq.apply(i) for i in range(seq.size()))

    kept = shuffle_files()
    store.publish(rows, "current")
    store.publish_all({"a": rows, "b": rows}, "several")
    store.write_partitions(rows, "log", ["k"])
    materialize(rows)
    for _ in range(50):  # files are removed in the background
        if shuffle_files() <= kept:
            break
        time.sleep(0.1)
    assert shuffle_files() <= kept
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == before


def test_the_last_write_is_read_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in (1, 2):
        store.write_partitions(spark.createDataFrame([(f"r{n}", n)], "run_id string, n int"), "log", ["run_id"])
    assert [tuple(r) for r in store.read_last_write("log").collect()] == [("r2", 2)]
    assert store.read("log").count() == 2


def test_observations_are_worked_out_once_before_they_are_split(spark, tmp_path):
    """Valid rows, rejects and asset ids come from stored columns, not from parsed hosts and records again."""
    for name in ("scan_runs", "scan_shards", "scan_payloads", "source_records"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    inv = Inventory(spark, str(tmp_path))
    for rows in (inv.scan_valid, inv.scan_quarantine, inv.feed_valid, inv.feed_quarantine, inv.resolved):
        assert "lambdafunction" not in rows._jdf.queryExecution().optimizedPlan().toString()
        assert rows.count() == 0
