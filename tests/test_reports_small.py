"""Golden results of the reports and KPIs over the small hand-made workbooks."""

from __future__ import annotations

import pytest

from loghours.plans import reports as R


def pairs(df, keys):
    return [(tuple(r[k] for k in keys), r["hours"]) for r in df.collect()]


def test_tester_by_team(spark, small_dir):
    got = pairs(R.tester_hours_by_team(spark, small_dir), ["team"])
    assert got == [(("CSO",), 26.5), (("Gchip",), 13.0), (("Other / Unassigned",), 5.0)]


def test_eng_by_team(spark, small_dir):
    got = pairs(R.eng_hours_by_team(spark, small_dir), ["team"])
    assert got == [(("CSO",), 6.0), (("Gchip",), 3.25), (("Other / Unassigned",), 2.5)]


def test_tester_by_month_tester(spark, small_dir):
    got = pairs(R.tester_hours_by_month_tester(spark, small_dir), ["month", "tester"])
    assert got == [
        (("2024-01", "T1"), 26.5), (("2024-01", "T2"), 12.0), (("2024-01", "T3"), 3.0),
        (("2024-02", "T1"), -2.0), (("2024-02", "T3"), 0.0), (("2024-02", "Unknown"), 5.0),
    ]


def test_eng_by_month_tester(spark, small_dir):
    got = pairs(R.eng_hours_by_month_tester(spark, small_dir), ["month", "tester"])
    assert got == [
        (("2024-01", "T1"), 7.5), (("2024-01", "T2"), 1.5), (("2024-03", "T1"), 0.12),
        (("2024-03", "T2"), 0.12), (("2024-03", "Unknown"), 2.5),
    ]


def test_tester_by_temperature(spark, small_dir):
    got = pairs(R.tester_hours_by_temperature(spark, small_dir), ["temperature"])
    assert got == [(("25",), 24.83), (("-40",), 9.0), (("85",), 6.33), (("Unknown",), 4.0),
                   (("125",), 0.33)]


def test_eng_by_month_engineer(spark, small_dir):
    got = pairs(R.eng_hours_by_month_engineer(spark, small_dir), ["month", "engineer"])
    assert got == [(("2024-01", "Eve"), 6.0), (("2024-01", "Fay"), 3.0),
                   (("2024-03", "Eve、Fay"), 0.25), (("2024-03", "Fay"), 2.5)]


def test_tester_by_requestor(spark, small_dir):
    got = pairs(R.tester_hours_by_requestor(spark, small_dir), ["requestor"])
    assert got == [(("Ana",), 26.5), (("Cy-Lin",), 9.0), (("Bo",), 4.0), (("Unknown",), 4.0),
                   (("ana",), 1.0), (("Dee",), 0.0)]


def test_eng_by_requestor(spark, small_dir):
    got = pairs(R.eng_hours_by_requestor(spark, small_dir), ["requestor"])
    assert got == [(("Ana",), 6.0), (("Bo",), 3.0), (("Dee",), 2.5), (("Cy-Lin",), 0.25)]


def test_breakdown_and_task_text(spark, small_dir):
    rows = {(r["month"], r["tester"]): r for r in R.tester_hours_by_month_tester(spark, small_dir).collect()}
    jan = rows[("2024-01", "T1")]
    assert jan["breakdown"] == "Total: 26.50 hrs\n  ├ CSO: 23.50 hrs\n  ├ Gchip: 3.00 hrs"
    assert jan["task_details"] == (
        "🏢 [CSO] Task Details:\n  • Lot A\n  • Burn-in\n  • Burn-in"
        "\n\n----------------------------------------\n\n"
        "🏢 [Gchip] Task Details:\n  • Lot A"
    )
    assert rows[("2024-02", "T1")]["breakdown"] == "Total: -2.00 hrs"
    assert rows[("2024-02", "Unknown")]["task_details"] == "No details provided (N/A)"


def test_chinese_wording(spark, small_dir):
    rows = {(r["month"], r["tester"]): r
            for r in R.tester_hours_by_month_tester(spark, small_dir, locale="zh").collect()}
    assert rows[("2024-01", "T1")]["breakdown"].startswith("總計: 26.50 hrs")
    assert rows[("2024-01", "T1")]["task_details"].startswith("🏢 【CSO】 任務明細：\n  • Lot A")
    assert rows[("2024-02", "Unknown")]["task_details"] == "無詳細說明 (N/A)"


def test_empty_months_give_no_rows_and_full_schema(spark, small_dir):
    df = R.tester_hours_by_month_tester(spark, small_dir, months=[])
    assert df.count() == 0
    assert df.columns == ["month", "tester", "hours", "breakdown", "task_details"]


@pytest.mark.parametrize(
    "months,expected",
    [
        (None, (91, 44.5, 10920.0, -10875.5, 11.75, "T1")),
        (["2024-02"], (29, 3.0, 3480.0, -3477.0, 0.0, "Unknown")),
        ([], (30, 0.0, 3600.0, -3600.0, 0.0, "N/A")),
        (["2030-01"], (30, 0.0, 3600.0, -3600.0, 0.0, "N/A")),
    ],
)
def test_kpi_summary(spark, small_dir, months, expected):
    row = R.kpi_summary(spark, small_dir, months=months).collect()
    assert len(row) == 1
    assert tuple(row[0]) == expected


def test_kpi_by_month_matches_single_month_summary(spark, small_dir):
    by_month = {r["month"]: tuple(r)[1:] for r in R.kpi_by_month(spark, small_dir).collect()}
    assert sorted(by_month) == ["2024-01", "2024-02", "2024-03"]
    for m, got in by_month.items():
        assert got == tuple(R.kpi_summary(spark, small_dir, months=[m]).collect()[0])
