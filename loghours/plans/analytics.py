"""Analytical views over the facts: team and requestor splits, utilization, loads,
arrival lags, revisions, repeats and roster upkeep.

Views that set two logs side by side union tagged rows and aggregate once, so each is
a single shuffle with map-side partial sums and no join of two aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loghours.functions import (
    UNKNOWN,
    amount,
    amount_descending,
    amount_to6,
    amount_unrounded,
    amount_value,
    clean_note,
    days_in_month,
    fold_label,
    month_label,
    month_start,
    months_between_labels,
    sum_amounts,
    sum_hours,
)
from loghours.operators.clean import distinct_sheet_rows
from loghours.operators.joins import join_lookup
from loghours.operators.ranking import rank_by
from loghours.operators.summarize import plain_task_list as plain_task_list_op
from loghours.operators.summarize import team_subtotals as team_subtotals_op
from loghours.operators.teams import UNASSIGNED
from loghours.plans.facts import ENGINEER, TESTER, clean_frame, facts_frame, load
from loghours.plans.store import store
from loghours.sources.tables import Tables


def _side_by_side(tables: Tables, keys: Sequence[str], months=None, team: bool = False) -> DataFrame:
    """Tagged union of tester and engineering facts allocated only on `keys` dimensions.

    Columns: keys, [team], month, log ('t' or 'e'), hours (an amount).
    """
    parts = []
    for spec, tag in ((TESTER, "t"), (ENGINEER, "e")):
        dims = [k for k in keys if k in spec.dims]
        f = facts_frame(tables, spec, dims=dims, months=months, team=team or "team" in keys)
        cols = list(dict.fromkeys([*keys, *(["team"] if team else []), "month"]))
        parts.append(f.select(*cols, F.lit(tag).alias("log"), amount("hours").alias("hours")))
    return parts[0].unionByName(parts[1])


def _log_sum(tag: str) -> Column:
    return sum_amounts(F.when(F.col("log") == tag, F.col("hours")))


def team_subtotals(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Per month and machine: total tester hours and the CSO, Gchip and Other parts."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester"], months=months)
    return team_subtotals_op(facts, ["month", "tester"]).orderBy("month", "tester")


def plain_task_list(spark: SparkSession, base_dir: str, months=None, locale="en") -> DataFrame:
    """Distinct task notes per month and machine as plain bullets, first seen first."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester"], months=months, seen=True,
                        team=False)
    return plain_task_list_op(facts, ["month", "tester"], locale)


def engineer_tester_crosscheck(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Per month and machine: machine hours beside the engineering hours logged against it."""
    both = _side_by_side(load(spark, base_dir), ["month", "tester"], months)
    agg = both.groupBy("month", "tester").agg(_log_sum("t").alias("m"), _log_sum("e").alias("e"))
    ratio = F.when(amount_to6(F.col("m")) != 0, amount_unrounded(F.col("e")) / amount_unrounded(F.col("m")))
    return agg.select("month", "tester", amount_value(F.col("m")).alias("machine_hours"),
                      amount_value(F.col("e")).alias("engineer_hours"),
                      ratio.alias("engineer_per_machine_hour")).orderBy("month", "tester")


def team_month_hours(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Tester and engineering hours per month and team, side by side."""
    both = _side_by_side(load(spark, base_dir), ["month", "team"], months)
    agg = both.groupBy("month", "team").agg(_log_sum("t").alias("t"), _log_sum("e").alias("e"))
    return agg.select("month", "team", amount_value(F.col("t")).alias("tester_hours"),
                      amount_value(F.col("e")).alias("engineer_hours")).orderBy("month", "team")


def requestor_month_hours(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Tester and engineering hours each requestor token consumed each month, with its team."""
    both = _side_by_side(load(spark, base_dir), ["month", "requestor"], months, team=True)
    agg = both.groupBy("month", "requestor").agg(
        F.first("team").alias("team"), _log_sum("t").alias("t"), _log_sum("e").alias("e"))
    return agg.select("month", "requestor", "team", amount_value(F.col("t")).alias("tester_hours"),
                      amount_value(F.col("e")).alias("engineer_hours")).orderBy("month", "requestor")


def unassigned_requestor_hours(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Requestors in no team, ranked by the hours they consumed in both logs."""
    both = _side_by_side(load(spark, base_dir), ["requestor"], months, team=True)
    agg = (
        both.where(F.col("team") == UNASSIGNED)
        .groupBy("requestor")
        .agg(_log_sum("t").alias("t"), _log_sum("e").alias("e"), sum_amounts("hours").alias("both"),
             F.countDistinct("month").alias("months_active"))
    )
    return agg.select(
        "requestor", amount_value(F.col("t")).alias("tester_hours"), amount_value(F.col("e")).alias("engineer_hours"),
        amount_value(F.col("both")).alias("total_hours"), F.col("months_active").cast("bigint"),
    ).orderBy(F.col("total_hours").desc(), F.col("requestor").asc())


def requestor_label_variants(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Requestor tokens that differ only by case or white space from another token."""
    both = _side_by_side(load(spark, base_dir), ["requestor"], months, team=True)
    # A requestor has one team.
    per_token = both.groupBy("requestor", "team").agg(
        _log_sum("t").alias("t"), _log_sum("e").alias("e"))
    per_token = per_token.withColumn("folded", fold_label("requestor"))
    w = Window.partitionBy("folded")
    variants = per_token.withColumn("n", F.count(F.lit(1)).over(w)).where(F.col("n") >= 2)
    return variants.select("folded", "requestor", "team", amount_value(F.col("t")).alias("tester_hours"),
                           amount_value(F.col("e")).alias("engineer_hours")).orderBy("folded", "requestor")


def temperature_mix_by_tester(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Each machine's hours per test temperature, with the temperature's share."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester", "temperature"], months=months,
                        team=False)
    agg = facts.groupBy("tester", "temperature").agg(sum_hours().alias("s"))
    total = sum_amounts("s", Window.partitionBy("tester"))
    share = F.when(amount_to6(total) != 0, amount_unrounded(F.col("s")) / amount_unrounded(total))
    return agg.select("tester", "temperature", amount_value(F.col("s")).alias("hours"),
                      share.alias("share")).orderBy("tester", "temperature")


def tester_monthly_utilization(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """How busy each machine was each month: allocated hours against the month's hours."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester"], months=months, team=False)
    agg = facts.groupBy("month", "tester").agg(sum_hours().alias("s"))
    available = (days_in_month("month") * 24).cast("double")
    return agg.select("month", "tester", amount_value(F.col("s")).alias("hours"),
                      available.alias("hours_available"),
                      (amount_unrounded(F.col("s")) / available).alias("utilization")).orderBy("month", "tester")


def engineer_monthly_load(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Each engineer's monthly hours and how many machines, requestors and entries they span."""
    facts = facts_frame(load(spark, base_dir), ENGINEER, months=months, team=False)
    agg = facts.groupBy("month", "engineer").agg(
        sum_hours().alias("s"),
        F.countDistinct("tester").alias("testers"),
        F.countDistinct("requestor").alias("requestors"),
        F.countDistinct("file_id", "row_seq").alias("entries"),
    )
    return agg.select("month", "engineer", amount_value(F.col("s")).alias("hours"),
                      F.col("testers").cast("bigint"), F.col("requestors").cast("bigint"),
                      F.col("entries").cast("bigint")).orderBy("month", "engineer")


def overbooked_tester_days(spark: SparkSession, base_dir: str, limit: float = 24.0, months=None) -> DataFrame:
    """Machine-days with more hours logged than `limit` (a day holds 24)."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester"], months=months, team=False, first="first")
    agg = (
        facts.where(F.col("tester") != UNKNOWN)
        .groupBy(F.to_date("work_date").alias("day"), "tester")
        .agg(sum_hours().alias("s"), F.count_if("first").alias("entries"))
    )
    return agg.where(amount_to6(F.col("s")) > F.lit(limit)).select(
        "day", "tester", amount_value(F.col("s")).alias("hours"), F.col("entries").cast("bigint")
    ).orderBy("day", "tester")


def tester_ranking(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """All machines ranked by allocated tester hours; rank 1 is the busiest machine."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester"], months=months, team=False)
    agg = facts.groupBy("tester").agg(sum_hours().alias("s"))
    agg = agg.select("tester", amount_value(F.col("s")).alias("hours"), "s")
    ranked = rank_by(agg, [*amount_descending(F.col("s")), F.col("tester")])
    return ranked.select("tester", "hours", "rank").orderBy("rank")


def hours_by_task_note(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Tester hours per team and trimmed task note, largest first."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["requestor"], months=months)
    agg = (
        facts.withColumn("note", clean_note("task_details"))
        .where(F.col("note").isNotNull())
        .groupBy("team", "note")
        .agg(sum_hours().alias("s"), F.countDistinct("file_id", "row_seq").alias("entries"))
    )
    return agg.select("team", "note", amount_value(F.col("s")).alias("hours"),
                      F.col("entries").cast("bigint")).orderBy(F.col("hours").desc(), "team", "note")


def _arrivals(tables: Tables, months=None) -> DataFrame:
    """Clean tester rows with the landing path and arrival month of their file."""
    files = tables.files.select("file_id", "path", "modified_at").dropDuplicates(["file_id"])
    rows = clean_frame(tables, TESTER, months)
    return join_lookup(rows, files, "file_id", "inner").withColumn("arrival_month",
                                                                   month_label("modified_at"))


def late_entries(spark: SparkSession, base_dir: str, min_lag: int = 2) -> DataFrame:
    """Tester entries that arrived min_lag or more calendar months after their work month."""
    rows = _arrivals(load(spark, base_dir))
    lag = months_between_labels("month", "arrival_month")
    return rows.select("file_id", "row_seq", "path", "month", "arrival_month", lag.alias("lag_months"),
                       "hours").where(F.col("lag_months") >= min_lag).orderBy("file_id", "row_seq")


def month_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's tester total grew with each arrival month, until it settled."""
    rows = _arrivals(load(spark, base_dir))
    agg = rows.groupBy("month", "arrival_month").agg(sum_hours().alias("s"))
    w = Window.partitionBy("month").orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, 0)
    return agg.select("month", "arrival_month", amount_value(F.col("s")).alias("added_hours"),
                      amount_value(sum_amounts("s", w)).alias("cumulative_hours")).orderBy("month", "arrival_month")


def repeated_entries_across_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tester entries whose six cells recur in two or more uploaded files."""
    rows = distinct_sheet_rows(load(spark, base_dir).tester)
    cells = list(TESTER.cells)
    agg = rows.groupBy(*cells).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("file_id")).alias("file_ids"),
    ).withColumn("n_files", F.size("file_ids"))
    return agg.where(F.col("n_files") >= 2).select(
        *cells, F.col("n_files").cast("bigint"), F.col("n_rows").cast("bigint"), "file_ids")


def late_entry_share_by_month(spark: SparkSession, base_dir: str, min_lag: int = 2) -> DataFrame:
    """What share of each month's tester hours arrived min_lag or more months late, and the
    greatest lag seen, which tells how long a month stays open."""
    rows = _arrivals(load(spark, base_dir)).withColumn("lag", months_between_labels("month", "arrival_month"))
    agg = rows.groupBy("month").agg(
        sum_hours().alias("s"), sum_amounts(F.when(F.col("lag") >= min_lag, amount("hours"))).alias("late"),
        F.max("lag").alias("last_lag_months"))
    share = F.when(amount_unrounded(F.col("s")) != 0, amount_unrounded(F.col("late")) / amount_unrounded(F.col("s")))
    return agg.select("month", amount_value(F.col("s")).alias("hours"), amount_value(F.col("late")).alias("late_hours"),
                      share.alias("late_share"), "last_lag_months").orderBy("month")


def tester_idle_days(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """The days of every month on which each machine logged no hours, also for machines
    without any entry in that month."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester"], months=months, team=False)
    days = facts.groupBy("tester", "month", F.to_date("work_date").alias("day")).agg(sum_hours().alias("s"))
    busy = days.groupBy("tester", "month").agg(F.collect_list(F.when(amount_to6(F.col("s")) > 0, F.col("day"))).alias("busy"))
    busy = store(spark, busy, "busy_days")
    # Every machine with every month is what the result lists.
    testers = busy.where(F.col("tester") != UNKNOWN).select("tester").distinct()
    grid = testers.join(busy.select("month").distinct(), how="cross")
    first = month_start("month")
    idle = F.array_except(F.sequence(first, F.last_day(first)), F.coalesce("busy", F.array().cast("array<date>")))
    return grid.join(busy, ["tester", "month"], "left").select(
        "month", "tester", days_in_month("month").alias("days"), idle.alias("idle_dates")).select(
        "month", "tester", "days", F.size("idle_dates").alias("idle_days"), "idle_dates").orderBy("month", "tester")
