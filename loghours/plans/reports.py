"""The dashboard's reports, KPI summary and filter choices as queries over a folder of tables.

Every query takes (spark, base_dir, ...parameters) and returns a lazy DataFrame.
months: None means every month; an empty list gives no rows. locale: 'en' or 'zh'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghours.functions import amount_value, sum_hours
from loghours.operators import kpi as kpi_ops
from loghours.operators import teams as team_ops
from loghours.operators.summarize import summarize_hours
from loghours.plans.facts import ENGINEER, TESTER, clean_frame, facts_frame, load
from loghours.plans.store import store
from loghours.sources.tables import LogSpec, Tables


def hours_report(tables: Tables, spec: LogSpec, keys: Sequence[str], *, breakdown: bool,
                 order: str, months: Sequence[str] | None = None, locale: str = "en") -> DataFrame:
    """A grouped report over one log's facts, allocating only the dimensions it needs."""
    dims = [k for k in keys if k in spec.dims]
    facts = facts_frame(tables, spec, dims=dims, months=months, seen=True)
    return summarize_hours(facts, keys, breakdown=breakdown, sectioned=True, locale=locale, order=order)


def tester_hours_by_team(spark: SparkSession, base_dir: str, months=None, locale="en") -> DataFrame:
    """Tester hours per team with each team's task list, largest first."""
    return hours_report(load(spark, base_dir), TESTER, ["team"], breakdown=False, order="hours",
                        months=months, locale=locale)


def eng_hours_by_team(spark: SparkSession, base_dir: str, months=None, locale="en") -> DataFrame:
    """Engineering hours per team (team follows the requestor) with task lists, largest first."""
    return hours_report(load(spark, base_dir), ENGINEER, ["team"], breakdown=False, order="hours",
                        months=months, locale=locale)


def tester_hours_by_month_tester(spark: SparkSession, base_dir: str, months=None,
                                 locale="en") -> DataFrame:
    """Tester hours per month and machine with team breakdown and task list, in key order."""
    return hours_report(load(spark, base_dir), TESTER, ["month", "tester"], breakdown=True,
                        order="keys", months=months, locale=locale)


def eng_hours_by_month_tester(spark: SparkSession, base_dir: str, months=None,
                              locale="en") -> DataFrame:
    """Engineering hours per month and machine with team breakdown and task list, in key order."""
    return hours_report(load(spark, base_dir), ENGINEER, ["month", "tester"], breakdown=True,
                        order="keys", months=months, locale=locale)


def tester_hours_by_temperature(spark: SparkSession, base_dir: str, months=None,
                                locale="en") -> DataFrame:
    """Tester hours per temperature label with team breakdown and task list, largest first."""
    return hours_report(load(spark, base_dir), TESTER, ["temperature"], breakdown=True,
                        order="hours", months=months, locale=locale)


def eng_hours_by_month_engineer(spark: SparkSession, base_dir: str, months=None,
                                locale="en") -> DataFrame:
    """Engineering hours per month and engineer with team breakdown and task list, in key order."""
    return hours_report(load(spark, base_dir), ENGINEER, ["month", "engineer"], breakdown=True,
                        order="keys", months=months, locale=locale)


def tester_hours_by_requestor(spark: SparkSession, base_dir: str, months=None,
                              locale="en") -> DataFrame:
    """Tester hours per requestor token with task lists, largest first."""
    return hours_report(load(spark, base_dir), TESTER, ["requestor"], breakdown=False,
                        order="hours", months=months, locale=locale)


def eng_hours_by_requestor(spark: SparkSession, base_dir: str, months=None,
                           locale="en") -> DataFrame:
    """Engineering hours per requestor token with task lists, largest first."""
    return hours_report(load(spark, base_dir), ENGINEER, ["requestor"], breakdown=False,
                        order="hours", months=months, locale=locale)


def filter_report(report: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Keep chosen values of one report key after aggregation; None keeps every row."""
    return report if values is None else report.where(F.col(column).isin(list(values)))


def filtered_requestor_report(spark: SparkSession, base_dir: str,
                              requestors: Sequence[str] | None = None) -> DataFrame:
    """The per-requestor tester report restricted to chosen requestors, totals unchanged."""
    return filter_report(tester_hours_by_requestor(spark, base_dir), "requestor", requestors)


def dimension_values(report: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of one report key (filter choices)."""
    return report.select(column).distinct().orderBy(column)


def tester_dimension_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct machine labels of the month-by-machine tester report, sorted by code point."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester"], team=False)
    return facts.select("tester").distinct().orderBy("tester")


def chart_series(spark: SparkSession, base_dir: str, testers: Sequence[str] | None = None) -> DataFrame:
    """Data behind the monthly per-machine chart: every (month, tester) pair of the kept
    report rows, with the report hours or null where the pair has no row."""
    tables = load(spark, base_dir)
    facts = facts_frame(tables, TESTER, dims=["tester"], team=False)
    sums = facts.groupBy("month", "tester").agg(amount_value(sum_hours()).alias("hours"))
    if testers is not None:
        sums = sums.where(F.col("tester").isin(list(testers)))
    # Stored, so that the grid takes no further pass over the log.
    sums = store(spark, sums, "chart_sums")
    # Grid: months x testers of the kept rows. Both sides are distinct label lists of a
    # report (bounded by months and machine labels), so the pair grid is a report grid.
    month_list = sums.select("month").distinct()
    tester_list = sums.select("tester").distinct()
    grid = month_list.join(tester_list, how="cross")
    return grid.join(sums, ["month", "tester"], "left").orderBy("month", "tester")


def month_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month present in either clean log, ascending."""
    tables = load(spark, base_dir)
    return kpi_ops.month_domain(clean_frame(tables, TESTER), clean_frame(tables, ENGINEER)).orderBy("month")


def _tokens(tables: Tables, months) -> DataFrame:
    t = facts_frame(tables, TESTER, dims=["requestor"], months=months, team=False)
    e = facts_frame(tables, ENGINEER, dims=["requestor"], months=months, team=False)
    return team_ops.requestor_tokens(t, e)


def requestor_domain(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Every requestor token of either log within the months, ascending by code point."""
    return _tokens(load(spark, base_dir), months).orderBy("requestor")


def active_roster(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Roster rows whose requestor occurs as a token in either log within the months."""
    tables = load(spark, base_dir)
    return team_ops.active_roster(tables.roster, _tokens(tables, months))


def roster_candidates(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Per team, the requestor tokens not already claimed by the other team."""
    tables = load(spark, base_dir)
    return team_ops.roster_candidates(tables.roster, _tokens(tables, months)).orderBy("team", "requestor")


def kpi_summary(spark: SparkSession, base_dir: str, months=None, tester_count: int = 10,
                utilization: float = kpi_ops.DEFAULT_UTILIZATION) -> DataFrame:
    """One-row KPI summary for the chosen months."""
    tables = load(spark, base_dir)
    return kpi_ops.kpi_summary(clean_frame(tables, TESTER, months), clean_frame(tables, ENGINEER, months),
                               tester_count, utilization)


def kpi_by_month(spark: SparkSession, base_dir: str, tester_count: int = 10,
                 utilization: float = kpi_ops.DEFAULT_UTILIZATION) -> DataFrame:
    """The KPI summary of every single month, for a trend against the target."""
    tables = load(spark, base_dir)
    return kpi_ops.kpi_by_month(clean_frame(tables, TESTER), clean_frame(tables, ENGINEER),
                                tester_count, utilization).orderBy("month")


def monthly_utilization(spark: SparkSession, base_dir: str, tester_count: int = 10,
                        utilization: float = kpi_ops.DEFAULT_UTILIZATION) -> DataFrame:
    """Each month's tester hours against the fleet capacity target."""
    tables = load(spark, base_dir)
    tc, ec = clean_frame(tables, TESTER), clean_frame(tables, ENGINEER)
    return kpi_ops.monthly_utilization(kpi_ops.month_domain(tc, ec), tc, tester_count,
                                       utilization).orderBy("month")
