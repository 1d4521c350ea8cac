"""The series behind the dashboard's eight charts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loghours.functions import amount_value, split_labels, sum_amounts, sum_hours
from loghours.operators.ranking import rank_by
from loghours.operators.teams import assign_team
from loghours.plans.facts import ENGINEER, TESTER, clean_frame, load
from loghours.plans.store import store

TITLES = {"tester": "[Tester Hours] ", "engineer": "[Engineering Hours] "}
TEAM_CHART, REQUESTOR_CHART = "Total by Team", "Total by Requestor"
# Charts of one log: (title, label cell, with a series per label over the months).
CHARTS = {
    TESTER: ((REQUESTOR_CHART, "requestor", False), ("Total by TEMP", "temperature", False),
             ("Monthly by Tester", "tester", True)),
    ENGINEER: ((REQUESTOR_CHART, "requestor", False), ("Monthly by Engineer", "engineer", True),
               ("Monthly by Tester", "tester", True)),
}


def _point(title: str, month: Column, names: Column) -> Callable[[Column], Column]:
    """What a label gets of its entry: an equal share of the hours."""
    return lambda label: F.struct(F.lit(title).alias("title"), month.alias("month"), label.alias("label"),
                                  (F.col("hours") / names).alias("hours"))


def _label_sums(rows: DataFrame, spec) -> DataFrame:
    """(log, title, month, label, hours) of all charts but the teams', from one pass over a log."""
    points = []
    for title, cell, monthly in CHARTS[spec]:
        names = split_labels(cell)
        month = F.col("month") if monthly else F.lit(None).cast("string")
        points.append(F.transform(names, _point(title, month, F.size(names))))
    return rows.select(F.inline(F.concat(*points))).groupBy("title", "month", "label").agg(
        sum_hours().alias("hours")).select(F.lit(TITLES[spec.name]).alias("log"), "*")


def dashboard_chart_series(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """All eight charts in one table: chart, x, series, position, hours.

    Total charts have a row per report row (series null). Monthly charts have a row for every
    month with every machine or engineer of the report; hours is null where the report has
    none. position is the place of x on its axis, from 1.
    """
    tables = load(spark, base_dir)
    sums = reduce(DataFrame.unionByName, [_label_sums(clean_frame(tables, spec, months), spec) for spec in CHARTS])
    # A team's hours are those of its requestors.
    is_requestor = F.col("title") == REQUESTOR_CHART
    own = F.struct("title", "label")
    team = F.struct(F.lit(TEAM_CHART).alias("title"), F.col("team").alias("label"))
    points = assign_team(sums, tables.roster, "label").select(
        "log", "month", "hours", F.inline(F.when(is_requestor, F.array(own, team)).otherwise(F.array(own))))
    points = store(spark, points.groupBy(F.concat("log", "title").alias("chart"), "month", "label").agg(
        amount_value(sum_amounts("hours")).alias("hours")), "chart_points")

    totals = rank_by(points.where(F.col("month").isNull()).select("chart", "label", "hours"),
                     [F.col("chart"), F.col("hours").desc(), F.col("label")])
    starts = totals.groupBy("chart").agg(F.min("rank").alias("start"))
    totals = totals.join(starts, "chart").select(
        "chart", F.col("label").alias("x"), F.lit(None).cast("string").alias("series"),
        (F.col("rank") - F.col("start") + 1).alias("position"), "hours")

    monthly = points.where(F.col("month").isNotNull())
    axes = monthly.groupBy("chart").agg(F.sort_array(F.collect_set("month")).alias("months"))
    series = monthly.groupBy("chart", "label").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "hours"))).alias("by_month"))
    grid = series.join(axes, "chart").select("chart", "label", "by_month", F.posexplode("months").alias("at", "x"))
    return totals.unionByName(grid.select(
        "chart", "x", F.col("label").alias("series"), (F.col("at") + 1).alias("position"),
        F.try_element_at("by_month", F.col("x")).alias("hours"))).orderBy("chart", "position", "series")
