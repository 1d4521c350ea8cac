"""Hand-computed results of analytical queries over the small made-up workbooks."""

from __future__ import annotations

import datetime as dt

from conftest import write_small_tables

from loghours.plans import analytics, charts, notes, reports, revisions


def test_chart_points(spark, small_dir):
    rows = {(r.chart, r.x, r.series): (r.position, r.hours) for r in charts.dashboard_chart_series(spark, small_dir).collect()}
    assert len({chart for chart, _, _ in rows}) == 8
    assert rows["[Tester Hours] Total by Team", "Gchip", None] == (2, 13.0)
    assert rows["[Tester Hours] Total by TEMP", "-40", None] == (2, 9.0)
    assert rows["[Tester Hours] Monthly by Tester", "2024-02", "T2"] == (2, None)
    assert rows["[Engineering Hours] Monthly by Engineer", "2024-03", "Fay"] == (2, 2.5)


def test_late_share(spark, small_dir):
    got = [tuple(r) for r in analytics.late_entry_share_by_month(spark, small_dir).collect()]
    assert got == [("2024-01", 41.5, 41.5, 1.0, 2), ("2024-02", 3.0, 0.0, 0.0, 1)]


def test_idle_days(spark, small_dir):
    rows = {(r.month, r.tester): r for r in analytics.tester_idle_days(spark, small_dir).collect()}
    assert set(rows) == {(m, t) for m in ("2024-01", "2024-02") for t in ("T1", "T2", "T3")}
    assert rows["2024-02", "T1"].idle_days == 29  # only a correction below zero
    assert rows["2024-01", "T2"].idle_days == 29
    assert dt.date(2024, 1, 5) not in rows["2024-01", "T2"].idle_dates


def _tables(spark, folder, tester_rows, files=None):
    return write_small_tables(spark, str(folder), tester_rows=tester_rows, engineer_rows=[], files_rows=files)


def test_lots_kinds_and_huge_hours(spark, tmp_path):
    rows = [(1, 5, "2024-01-05", "T1", ".5", "25", "Ana", " Lot W1234-05 / burn-in"),
            (1, 6, "2024-01-07", "T1", "5.", "25", "Ana", "Lot W1234-06 / Burn-in"),
            (1, 7, "2024-01-08", "T1", "2", "25", "Ana", "Lot W1234-067"),
            (1, 8, "2024-01-09", "T2", "1e20", "25", "Ana", None)]
    folder = _tables(spark, tmp_path, rows)
    lots = {r.lot: tuple(r)[1:] for r in notes.lot_hours(spark, folder).collect()}
    assert lots["W1234"] == (5.5, 0.0, 2, dt.date(2024, 1, 5), dt.date(2024, 1, 7))
    assert lots["Unknown"][2] == 0
    kinds = {r.kind: r.tester_hours for r in notes.task_kinds(spark, folder, min_share=0.5).collect()}
    assert kinds == {"burn-in": 5.5, "Other": 2.0, "Unknown": 1e20}
    assert reports.kpi_summary(spark, folder).first().top_tester == "T2"


def test_revision_changes(spark, tmp_path):
    files = [(i, "/up/a.xlsx", dt.datetime(2024, 2, i), 1, None, None, None, None) for i in (1, 2)]
    same = ("2024-01-05", "T1", "3", "25", "Ana", None)
    rows = [(1, 5, *same), (2, 5, *same), (1, 6, *same), (2, 7, *same),
            (1, 8, *same), (2, 8, "someday", *same[1:])]
    got = {r.row_seq: (r.change, r.hours_before, r.hours_after)
           for r in revisions.workbook_revision_changes(spark, _tables(spark, tmp_path, rows, files)).collect()}
    assert got == {6: ("removed", 3.0, None), 7: ("added", None, 3.0), 8: ("changed", 3.0, None)}
