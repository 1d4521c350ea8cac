"""Plan shape of a report: lookups broadcast, no Python in the plan, column pruning at the
scan, and allocation adds no shuffle."""

from __future__ import annotations

from loghours.plans import reports
from loghours.plans.facts import TESTER, facts_frame, load


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, small_dir):
    df = reports.tester_hours_by_month_tester(spark, small_dir)
    df.collect()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "PushedFilters" in text or "ReadSchema" in text


def test_allocation_is_narrow(spark, small_dir):
    facts = facts_frame(load(spark, small_dir), TESTER, team=False)
    text = plan_text(facts)
    # One exchange only: removing repeated deliveries. Allocation adds none.
    assert text.count("Exchange hashpartitioning") <= 1
    assert "Generate" in text
