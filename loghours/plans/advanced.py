"""Sketch-based estimates, machine groups, forecasts, anomalies and latest-version views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loghours.functions import (
    UNKNOWN,
    amount_unrounded,
    amount_value,
    clean_note,
    days_in_month,
    month_start,
    split_labels,
    sum_amounts,
    sum_hours,
)
from loghours.operators.allocate import allocate
from loghours.operators.clean import clean_log
from loghours.operators.graph import component_sizes, connected_components, star_edges
from loghours.operators.joins import join_lookup
from loghours.operators.kpi import DEFAULT_UTILIZATION
from loghours.operators.versions import latest_versions
from loghours.plans.facts import TESTER, clean_frame, facts_frame, load
from loghours.plans.store import store

# Relative standard deviation of the distinct-count sketch: 1%, well inside a 5% bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_requestors_per_month(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Estimated distinct requestor tokens per month (HyperLogLog++ sketch, 1% RSD)."""
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["requestor"], months=months, team=False)
    return facts.groupBy("month").agg(
        F.approx_count_distinct("requestor", DISTINCT_RSD).cast("double").alias("distinct_requestors")
    ).orderBy("month")


def approx_entry_hours_quantiles(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Median, 90th and 99th percentile of allocated fact hours per machine (quantile sketch)."""
    facts = facts_frame(load(spark, base_dir), TESTER, months=months, team=False)
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = facts.groupBy("tester").agg(q.alias("q"))
    return agg.select("tester", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99")).orderBy("tester")


def approx_top_testers_by_month(spark: SparkSession, base_dir: str, min_share: float = 0.045,
                                months=None) -> DataFrame:
    """Machines that took at least about 5% of a month's tester hours.

    The per-(month, machine) sums are exact and cheap (map-side partial sums reduce each
    task to one row per pair), so the only tolerance used is on the share threshold.
    """
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester"], months=months, team=False)
    agg = facts.groupBy("month", "tester").agg(sum_hours().alias("s"))
    total = amount_unrounded(sum_amounts("s", Window.partitionBy("month")))
    hours = amount_unrounded(F.col("s"))
    share = F.when(total != 0, hours / total)
    return agg.select("month", "tester", hours.alias("hours"), share.alias("share")) \
        .where(F.col("share") >= min_share).select("month", "tester", "hours").orderBy("month", "tester")


def tester_share_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines booked together on one entry, grouped transitively into connected sets."""
    rows = clean_frame(load(spark, base_dir), TESTER).select(split_labels("tester").alias("tokens"))
    nodes = rows.select(F.explode("tokens").alias("node")).distinct()
    comps = component_sizes(connected_components(nodes, star_edges(rows)))
    return comps.select(F.col("node").alias("tester"), F.col("root").alias("group_root"),
                        F.col("size").alias("group_size")).orderBy("tester")


# A month counts half as much in the forecast as one this many months later.
HALF_LIFE = 6
# Pull of a trend towards none, in squared months: a short history barely moves it.
TREND_DAMPING = 12.0


def tester_hours_forecast(spark: SparkSession, base_dir: str, horizon: int = 3,
                          utilization: float = DEFAULT_UTILIZATION) -> DataFrame:
    """Forecast each machine's monthly tester hours for the `horizon` months after the log's
    last one, beside the machine's capacity target.

    A damped straight line through the machine's monthly sums, recent months weighing more.
    Months without hours count as 0 from the machine's first month to the last of the whole
    log, so a retired machine goes to 0. A forecast is never below 0.
    Output: tester, month, forecast_hours, target_hours, history_months.
    """
    facts = facts_frame(load(spark, base_dir), TESTER, dims=["tester"], team=False).where(F.col("tester") != UNKNOWN)
    number = F.year(month_start("month")) * 12 + F.month(month_start("month")) - 1
    monthly = facts.groupBy("tester", "month").agg(amount_unrounded(sum_hours()).alias("y"))
    monthly = monthly.select("tester", number.alias("t"), "y")
    monthly = monthly.withColumn("last", monthly.agg(F.max("t")).scalar()).withColumn("x", F.col("t") - F.col("last"))

    def weight(x: Column) -> Column:
        return F.pow(F.lit(2.0), x / HALF_LIFE)

    sums = monthly.groupBy("tester", "last").agg(
        F.min("x").alias("x0"), F.sum(weight(F.col("x")) * F.col("y")).alias("wy"),
        F.sum(weight(F.col("x")) * F.col("x") * F.col("y")).alias("wxy"))
    # Empty months add to these sums as well, so they run over all months since the first.
    span = F.sequence("x0", F.lit(0))

    def over_span(value) -> Column:
        return F.aggregate(span, F.lit(0.0), lambda total, x: total + weight(x) * value(x))

    sums = sums.select("*", over_span(lambda x: F.lit(1.0)).alias("w"), over_span(lambda x: x).alias("wx"),
                       over_span(lambda x: x * x).alias("wxx"))
    slope = (F.col("wxy") - F.col("wx") * F.col("wy") / F.col("w")) / (
        F.col("wxx") - F.col("wx") * F.col("wx") / F.col("w") + TREND_DAMPING)
    ahead = sums.select("*", slope.alias("slope"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    value = F.col("wy") / F.col("w") + F.col("slope") * (F.col("ahead") - F.col("wx") / F.col("w"))
    t = F.col("last") + F.col("ahead")
    month = F.date_format(F.make_date(F.floor(t / 12).cast("int"), (t % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
    return ahead.select("tester", month.alias("month"), F.greatest(value, F.lit(0.0)).alias("forecast_hours"),
                        (1 - F.col("x0")).cast("bigint").alias("history_months")).select(
        "tester", "month", "forecast_hours", (days_in_month("month") * 24 * utilization).alias("target_hours"),
        "history_months").orderBy("tester", "month")


# The log as a whole counts as this many entries in what is usual for one machine, requestor or task.
PRIOR_ENTRIES = 10
# The smallest spread of hours: they are logged in quarters.
LEAST_SPREAD = 0.25


def entry_hours_anomalies(spark: SparkSession, base_dir: str, threshold: float = 3.5) -> DataFrame:
    """Entries whose hours are far from what their machine, requestor or task usually logs.

    For each of these contexts the history gives a median and a spread, the distance between
    the quartiles in standard deviations. Both are averaged with those of the whole log,
    which decides where a context has few entries. The score is the distance from the median
    in spreads; entries whose largest score exceeds `threshold` are listed.
    Output: file_id, row_seq, month, tester, requestor, task_details, hours, expected_hours,
    score, context.
    """
    entries = store(spark, clean_frame(load(spark, base_dir), TESTER), "entries_to_judge")

    def tokens(column: str) -> Column:
        return F.array_except(split_labels(column), F.array(F.lit(UNKNOWN)))

    # Notes can be kilobytes long, so their digests are grouped and joined.
    task = F.array(F.coalesce(F.md5(clean_note("task_details")), F.lit("")))
    keys = entries.select("file_id", "row_seq", "hours", tokens("tester").alias("t"), tokens("requestor").alias("r"), task.alias("n"))
    # There is always a task, so the outer form gives the same rows; the plain one would work out
    # all keys once more, to look for entries without any.
    seen = keys.select("file_id", "row_seq", "hours", F.size("t").alias("t"), F.size("r").alias("r"),
                       F.posexplode_outer(F.concat("t", "r", "n")).alias("place", "key"))
    context = F.when(F.col("place") < F.col("t"), "tester").when(F.col("place") < F.col("t") + F.col("r"), "requestor").otherwise("task")
    seen = seen.select("file_id", "row_seq", "hours", context.alias("context"), "key")

    quartiles = F.percentile_approx("hours", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    usual = seen.groupBy("context", "key").agg(quartiles.alias("q"), F.count(F.lit(1)).alias("n")).withColumn(
        "all", entries.agg(quartiles).scalar())

    def blended(value) -> Column:
        return (F.col("n") * value(F.col("q")) + PRIOR_ENTRIES * value(F.col("all"))) / (F.col("n") + PRIOR_ENTRIES)

    usual = usual.select("context", "key", blended(lambda q: q[1]).alias("expected_hours"),
                         F.greatest(blended(lambda q: (q[2] - q[0]) / 1.349), F.lit(LEAST_SPREAD)).alias("spread"))
    score = F.abs(F.col("hours") - F.col("expected_hours")) / F.col("spread")
    flagged = join_lookup(seen, usual, ["context", "key"], "inner").withColumn("score", score).where(
        F.col("score") > threshold).groupBy("file_id", "row_seq").agg(
        F.max(F.struct("score", "expected_hours", "context")).alias("b"))
    return entries.join(flagged, ["file_id", "row_seq"]).select(
        "file_id", "row_seq", "month", "tester", "requestor", "task_details", "hours",
        "b.expected_hours", "b.score", "b.context").orderBy(F.col("score").desc(), "file_id", "row_seq")


def latest_version_month_tester_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly tester hours per machine over only the latest upload of each workbook path."""
    tables = load(spark, base_dir)
    latest = latest_versions(tables.files.where(F.col("path").isNotNull())).select("file_id")
    rows = clean_log(tables.tester.join(latest, "file_id", "left_semi"), TESTER)
    return allocate(rows, ["tester"]).groupBy("month", "tester").agg(amount_value(sum_hours()).alias("hours")).orderBy(
        "month", "tester")


__all__ = [
    "approx_entry_hours_quantiles",
    "approx_requestors_per_month",
    "approx_top_testers_by_month",
    "entry_hours_anomalies",
    "latest_version_month_tester_hours",
    "latest_versions",
    "tester_hours_forecast",
    "tester_share_groups",
]
