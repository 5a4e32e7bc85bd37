"""Whole-history jobs: backfill, replay idempotence and late-run history rebuild."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netledger.operators.manifests import RUN_KEY, with_defaults
from netledger.operators import history
from netledger.plans import pipeline
from netledger.plans.inventory import Inventory
from netledger.sources.store import TableStore

SCOPE = ["tenant_ref", "zone_ref"]


def backfill_inventory(inv: Inventory, store: TableStore, as_of: Column) -> DataFrame:
    """Rebuild assets, history and changes for all stored runs in one pass (hash resolution).

    Because every merge rule is an associative aggregate, one pass over all runs equals
    folding the runs one at a time; the per-scope totals make that comparable.
    """
    assets = pipeline.resolve_merge_job(inv, store, as_of)
    hist = store.read("history")
    changes = store.read("changes")
    a = assets.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("assets"),
                                   F.count_if(F.col("active")).alias("active_assets"))
    v = hist.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("versions"))
    c = changes.groupBy(*SCOPE).agg(F.count_if(F.col("change_type") == "created").alias("created"),
                                    F.count_if(F.col("change_type") == "updated").alias("updated"))
    out = a.join(v, SCOPE, "full_outer").join(c, SCOPE, "full_outer")
    return out.select(*SCOPE, *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x)
                                for x in ["assets", "active_assets", "versions", "created", "updated"]])


def apply_chain(inv: Inventory, store: TableStore, as_of: Column) -> dict[str, DataFrame]:
    """Run registration, staging, normalization, merge, history and changes into a store."""
    pipeline.register_runs_job(inv, store)
    pipeline.stage_artifacts_job(inv, store)
    pipeline.normalize_job(inv, store)
    pipeline.resolve_merge_job(inv, store, as_of)
    return {
        "runs": store.read_current("runs"),
        "artifacts": store.read("artifacts"),
        "observations": store.read("observations"),
        "quarantine": pipeline.read_quarantine(store),
        "assets": store.read_current("assets_current"),
        "history": store.read("history"),
        "changes": store.read("changes"),
    }


def comparable(df: DataFrame) -> DataFrame:
    """Maps replaced by their sorted entries, so rows can be compared as multisets."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def compare_rows(name: str, first: DataFrame, second: DataFrame) -> DataFrame:
    """Row counts of a table's two states, and how many rows one has and the other has not."""
    first = comparable(first)
    second = comparable(second).select(*first.columns)
    both = (first.withColumns({"_first": F.lit(1), "_second": F.lit(0)})
            .unionByName(second.withColumns({"_first": F.lit(0), "_second": F.lit(1)})))
    counts = both.groupBy(*first.columns).agg(F.sum("_first").alias("_first"), F.sum("_second").alias("_second"))
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in [
        (F.col("_first"), "rows_first"), (F.col("_second"), "rows_second"), (F.abs(F.col("_first") - F.col("_second")), "differing")]]
        ).select(F.lit(name).alias("table_name"), "*")


def replay_run_idempotence(inv: Inventory, store: TableStore, as_of: Column) -> DataFrame:
    """Apply every run twice into one store and report rows that differ between the two results.

    The store never changes written files, so the tables of the first application can still be
    read after the second.
    """
    first = apply_chain(inv, store, as_of)
    second = apply_chain(Inventory(inv.spark, inv.tables_dir), store, as_of)  # nothing reused
    return reduce(DataFrame.unionByName, [compare_rows(name, first[name], second[name]) for name in first])


def rebuild_late_history(inv: Inventory) -> DataFrame:
    """Versions and changes of scopes where runs older than the applied history arrived,
    rebuilt in event (run time) order from the earliest late run on.

    The stored history is what has been applied; a scope's last applied time is its
    latest stored version start. A registered run is late when its run time is before
    that. For every version of an affected scope from the rebuild point on (stored and
    newly arrived alike), the change type in event order is given next to the type that
    applying in arrival order (stored history first, then runs as they arrived) would
    have produced. Windows are per asset, so no task holds more than one asset's versions.
    """
    asset = ["tenant_ref", "zone_ref", "asset_id"]
    stored = (history.distinct_versions(inv.table("asset_snapshots"))
              .select(*asset, "run_id", "valid_from", "active",
                      F.lit(0).alias("arrival_rank"), F.col("valid_from").alias("arrived_at"),
                      F.lit(False).alias("late_run")))
    applied = stored.groupBy(*SCOPE).agg(F.max("valid_from").alias("applied_until"))
    arrival = (with_defaults(inv.table("scan_runs")).groupBy(*RUN_KEY)
               .agg(F.min("received_at").alias("arrived_at")))
    runs = (inv.runs.select(*RUN_KEY, F.coalesce("ended_at", "started_at").alias("run_ts"))
            .join(arrival, RUN_KEY).join(applied, SCOPE, "left")
            .withColumn("late", F.coalesce(F.col("run_ts") < F.col("applied_until"), F.lit(False))))
    points = runs.filter("late").groupBy(*SCOPE).agg(F.min("run_ts").alias("rebuild_from"))
    arrived = (pipeline.history_rows(inv).join(runs.select(*RUN_KEY, "arrived_at", "late"), RUN_KEY)
               .select(*asset, "run_id", "valid_from", F.lit(True).alias("active"),
                       F.lit(1).alias("arrival_rank"), "arrived_at", F.col("late").alias("late_run")))
    affected = stored.unionByName(arrived).join(points, SCOPE)
    event_w = Window.partitionBy(*asset).orderBy("valid_from", "run_id", "arrival_rank")
    arrival_w = Window.partitionBy(*asset).orderBy("arrival_rank", "arrived_at", "run_id")

    def change_type(w: Window) -> Column:
        prev = F.lag("active").over(w)
        return (F.when(F.row_number().over(w) == 1, F.lit("created"))
                 .when(prev & ~F.col("active"), F.lit("deactivated"))
                 .when(~prev & F.col("active"), F.lit("reactivated"))
                 .otherwise(F.lit("updated")))

    typed = (affected.withColumn("valid_to", F.lead("valid_from").over(event_w))
                     .withColumn("change_type", change_type(event_w))
                     .withColumn("arrival_change_type", change_type(arrival_w)))
    out = typed.filter(F.col("valid_from") >= F.col("rebuild_from"))
    return out.select(*asset, "run_id", "valid_from", "valid_to", "change_type", "arrival_change_type",
                      "late_run", "rebuild_from")
