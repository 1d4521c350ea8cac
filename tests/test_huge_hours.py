"""Hours cells far beyond any real number, as a slip of the keyboard can make them."""

from __future__ import annotations

import pytest

from conftest import write_small_tables
from loghours.plans import advanced, analytics, charts, notes, reports

# Made up for the test: absurd hours beside ordinary ones.
ROWS = [
    ("a.xlsx", 5, "2024-01-05", "T1", "1e25", "25", "Ana", "Slip"),
    ("a.xlsx", 6, "2024-01-06", "T1", "2.5", "25", "Bo", "Lot A"),
    ("a.xlsx", 7, "2024-01-07", "T2/T3", "1e300", "85", "Dee", "Slip"),
    ("a.xlsx", 8, "2024-01-08", "T4/T5/T6", "10", "-40", "Bo", "Lot B"),
    ("a.xlsx", 9, "2024-01-09", "T7", "1e25", "-40", "Cy-Lin", "Slip"),
    ("b.xlsx", 5, "2024-01-09", "T7", "-1e25", "-40", "Cy-Lin", "Taken back"),
    ("b.xlsx", 6, "2024-01-09", "T7", "0.125", "-40", "Cy-Lin", "Lot B"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_small_tables(spark, str(tmp_path_factory.mktemp("huge")), tester_rows=ROWS)


def test_reports_keep_other_sums_exact(spark, folder):
    rows = {r["tester"]: r for r in reports.tester_hours_by_month_tester(spark, folder).collect()}
    assert {t: r["hours"] for t, r in rows.items()} == {
        "T1": 1e25, "T2": 5e299, "T3": 5e299, "T4": 3.33, "T5": 3.33, "T6": 3.33, "T7": 0.12}
    assert rows["T1"]["breakdown"] == (
        "Total: 10000000000000000000000000.00 hrs\n  ├ CSO: 10000000000000000000000000.00 hrs\n  ├ Gchip: 2.50 hrs")
    assert rows["T7"]["breakdown"] == "Total: 0.12 hrs\n  ├ Gchip: 0.12 hrs"
    by_team = [(r["team"], r["hours"]) for r in reports.tester_hours_by_team(spark, folder).collect()]
    assert by_team == [("Other / Unassigned", 1e300), ("CSO", 1e25), ("Gchip", 12.62)]


def test_kpi_and_subtotals(spark, folder):
    kpi = reports.kpi_summary(spark, folder).first()
    assert (kpi["tester_hours"], kpi["delta"], kpi["engineer_hours"], kpi["top_tester"]) == (1e300, 1e300, 11.75, "T2")
    assert {r["month"]: r["tester_hours"] for r in reports.monthly_utilization(spark, folder).collect()} == {
        "2024-01": 1e300, "2024-03": 0.0}
    parts = {r["tester"]: tuple(r)[2:] for r in analytics.team_subtotals(spark, folder).collect()}
    assert parts["T1"] == (1e25, 1e25, 2.5, 0.0)
    assert parts["T4"] == (3.33, 0.0, 3.33, 0.0)


def test_rankings_shares_and_running_sums(spark, folder):
    ranking = [(r["tester"], r["hours"]) for r in analytics.tester_ranking(spark, folder).collect()]
    assert ranking == [("T2", 5e299), ("T3", 5e299), ("T1", 1e25), ("T4", 3.33), ("T5", 3.33), ("T6", 3.33), ("T7", 0.12)]
    mix = {(r["tester"], r["temperature"]): r["share"] for r in analytics.temperature_mix_by_tester(spark, folder).collect()}
    assert mix["T2", "85"] == mix["T4", "-40"] == 1.0
    assert [r["cumulative_hours"] for r in analytics.month_revision_history(spark, folder).collect()] == [1e300]
    assert {r["tester"] for r in advanced.approx_top_testers_by_month(spark, folder).collect()} == {"T2", "T3"}


@pytest.mark.parametrize("query,column", [
    (analytics.requestor_month_hours, "tester_hours"), (analytics.hours_by_task_note, "hours"),
    (analytics.late_entry_share_by_month, "hours"), (advanced.latest_version_month_tester_hours, "hours"),
    (charts.dashboard_chart_series, "hours"), (notes.lot_hours, "tester_hours"), (notes.task_kinds, "tester_hours")])
def test_queries_report_the_huge_cell(spark, folder, query, column):
    assert max(r[column] or 0 for r in query(spark, folder).collect()) in (1e300, 5e299)
