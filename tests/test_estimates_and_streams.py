"""Forecasts, implausible hours, and alerts and facts that grow as files land."""

from __future__ import annotations

import pytest
from conftest import write_small_tables

from loghours.plans import advanced
from loghours.sources.tables import TESTER
from loghours.streaming import jobs


def entries(spark, folder, rows):
    """Rows of (date, machine, hours) by the same person on the same task."""
    return write_small_tables(spark, str(folder), engineer_rows=[], tester_rows=[
        (1, i, date, tester, str(hours), "25", "Ana", "Burn-in") for i, (date, tester, hours) in enumerate(rows, 5)])


def test_forecast(spark, tmp_path):
    months = [f"{2022 + m // 12}-{m % 12 + 1:02}-05" for m in range(24)]
    rows = [(d, "steady", 100) for d in months] + [(d, "retired", 100) for d in months[:12]]
    rows += [(d, "rising", 10 * i) for i, d in enumerate(months)] + [(months[-1], "new", 40), (months[-1], None, 9)]
    got = {(r.tester, r.month): r for r in advanced.tester_hours_forecast(spark, entries(spark, tmp_path, rows)).collect()}
    assert set(got) == {(t, m) for t in ("steady", "retired", "rising", "new") for m in ("2024-01", "2024-02", "2024-03")}
    assert got["steady", "2024-02"].forecast_hours == pytest.approx(100)
    assert got["steady", "2024-02"].target_hours == 29 * 24 / 2
    assert got["retired", "2024-01"].forecast_hours == pytest.approx(0, abs=2)
    assert got["retired", "2024-01"].history_months == 24
    assert 200 < got["rising", "2024-01"].forecast_hours < got["rising", "2024-03"].forecast_hours < 270
    assert got["new", "2024-03"].forecast_hours == pytest.approx(40)


def test_implausible_hours(spark, tmp_path):
    rows = [("2024-01-05", "T1", 8)] * 60 + [("2024-01-06", "T1", 168), ("2024-01-07", "T2", 90), ("2024-01-07", "T3", 8)]
    got = advanced.entry_hours_anomalies(spark, entries(spark, tmp_path, rows)).collect()
    assert [(r.tester, r.hours, r.expected_hours) for r in got][0] == ("T1", 168, 8)
    assert {r.tester: r.hours for r in got} == {"T1": 168, "T2": 90}  # T2 has no history of its own


def land(spark, folder, file_id, first, good, bad):
    rows = [(file_id, first + i, "2024-01-05" if i < good else "someday", "T1", "1", "25", "Ana", None) for i in range(good + bad)]
    spark.createDataFrame(rows, TESTER.raw_schema).write.mode("append").parquet(folder)


def test_an_alert_is_given_once_per_crossing(spark, tmp_path):
    source, sink, alerts, checkpoint = (str(tmp_path / n) for n in ("in", "state", "alerts", "progress"))
    for file_id, first, good, bad in ((1, 5, 9, 1), (1, 20, 9, 1), (2, 5, 30, 0), (1, 50, 60, 0), (2, 90, 0, 9)):
        land(spark, source, file_id, first, good, bad)
        jobs.run_file_quality_alerts(spark, source, sink, alerts, checkpoint)
    given = [(r.file_id, r.sheet_rows, r.raised) for r in jobs.read_alerts(spark, alerts).collect()]
    assert given == [(1, 10, True), (1, 80, False), (2, 39, True)]
    assert [tuple(r)[:3] for r in jobs.read_file_quality_alerts(spark, sink).collect()] == [(2, 39, 9)]
