"""Merging is order-independent, and folding runs one group at a time equals one pass."""

from __future__ import annotations

from pyspark.sql import functions as F

from netledger.operators import merge
from netledger.operators.history import ASSET_KEY
from netledger.plans.backfill import comparable
from netledger.plans.inventory import Inventory


def _same(a, b):
    a, b = comparable(a), comparable(b).select(*comparable(a).columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fold_by_run_groups_equals_one_pass(spark, small_dir):
    inv = Inventory(spark, small_dir)
    as_of = inv.as_of_column()
    resolved = inv.resolved_as_of(as_of)
    first_half = F.abs(F.hash("run_id", "record_id")) % 2 == 0
    once = merge.merged_parts(resolved, as_of)
    folded = merge.fold_parts(merge.merged_parts(resolved.filter(first_half), as_of),
                              merge.merged_parts(resolved.filter(~first_half), as_of))
    for name in ["names", "addresses", "services", "evidence", "labels", "os"]:
        _same(once[name].select(*folded[name].columns), folded[name])
    life = merge.with_activity(folded["lifecycle"], as_of)
    _same(once["lifecycle"], life.select(*once["lifecycle"].columns))


def test_folding_the_same_sightings_twice_changes_nothing(spark, small_dir):
    inv = Inventory(spark, small_dir)
    as_of = inv.as_of_column()
    parts = merge.merged_parts(inv.resolved_as_of(as_of), as_of)
    twice = merge.fold_parts(parts, parts)
    for name in ["names", "addresses", "services", "labels", "os"]:
        _same(parts[name].select(*twice[name].columns), twice[name])


def test_input_order_does_not_matter(spark, small_dir):
    inv = Inventory(spark, small_dir)
    as_of = inv.as_of_column()
    resolved = inv.resolved_as_of(as_of)
    shuffled = resolved.repartition(13, F.rand(7))
    a = merge.asset_summary(merge.merged_parts(resolved, as_of))
    b = merge.asset_summary(merge.merged_parts(shuffled, as_of))
    _same(a, b)
    assert a.select(*ASSET_KEY).distinct().count() == a.count() > 0
