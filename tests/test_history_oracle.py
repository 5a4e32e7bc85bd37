"""History, event and delivery queries agree with their reference SQL on the sample and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from netledger.operators import artifacts, events, history, manifests, reports
from netledger.plans.inventory import Inventory

CASES = {
    "close_versions": (lambda inv: history.close_versions(inv.versions), history.CLOSED_VERSIONS_SQL),
    "change_events": (lambda inv: history.change_events(inv.versions), history.VERSION_CHANGE_EVENTS_SQL),
    "lifecycle_events": (lambda inv: history.lifecycle_events(inv.versions), history.LIFECYCLE_FLIPS_SQL),
    "upsert_assets": (lambda inv: history.upsert_assets(inv.versions), history.CURRENT_ASSETS_SQL),
    "duplicate_history_rows": (lambda inv: history.duplicate_history_rows(inv.table("asset_snapshots")),
                               history.DUPLICATE_VERSIONS_SQL),
    "changes_over_time": (lambda inv: _daily(inv), history.DAILY_CHANGE_COUNTS_SQL),
    "stage_durations": (lambda inv: events.stage_durations(inv.table("stage_events")), events.STAGE_DURATIONS_SQL),
    "classify_errors": (lambda inv: events.classify_errors(inv.table("stage_events")), events.ERROR_CLASSES_SQL),
    "late_deliveries": (lambda inv: reports.late_deliveries(inv.table("scan_payloads"), inv.table("source_records")),
                        reports.LATENESS_BY_SOURCE_DAY_SQL),
    "drop_redelivered_payloads": (lambda inv: artifacts.drop_redelivered_payloads(inv.table("scan_payloads")),
                                  artifacts.FIRST_DELIVERIES_SQL),
    "upsert_runs": (lambda inv: manifests.upsert_runs(inv.table("scan_runs")), manifests.CURRENT_RUNS_SQL),
}


def _daily(inv):
    return reports.changes_over_time(history.compute_asset_changes(inv.versions))


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    build, sql = CASES[name]
    n = assert_same_rows(build(Inventory(spark, tables_dir)), sql, tables_dir)
    if which == "small_dir":
        assert n > 0
