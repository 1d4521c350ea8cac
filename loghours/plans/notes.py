"""Hours by what the free-text task notes say: wafer lots, and recurring kinds of work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loghours.functions import (
    AMOUNT,
    UNKNOWN,
    amount,
    amount_value,
    clean_note,
    fold_label,
    share_amount,
    strip_ws,
    sum_amounts,
)
from loghours.plans.facts import ENGINEER, TESTER, clean_frame, load
from loghours.plans.store import store
from loghours.sources.tables import Tables

# A note that begins like 'Lot W1234-05': the lot, then the wafer.
LOT = r"(?U)^Lot (W[0-9]{4})-([0-9]{2})(?:[\s\x{1c}-\x{1f}]|\z)"
# What is left of such a note names the kind of work.
_LOT_PREFIX = r"(?U)^lot w[0-9]{4}-[0-9]{2}[\s/]*"

OTHER = "Other"


def _both_logs(tables: Tables) -> DataFrame:
    """Clean rows of both logs: task_details, day, tester_hours, engineer_hours (one of them null)."""
    parts = []
    for spec in (TESTER, ENGINEER):
        def hours(of) -> Column:
            return (amount("hours") if of is spec else F.lit(None).cast(AMOUNT)).alias(f"{of.name}_hours")

        parts.append(clean_frame(tables, spec).select(
            "task_details", F.to_date("work_date").alias("day"), hours(TESTER), hours(ENGINEER)))
    return parts[0].unionByName(parts[1])


def lot_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machine and engineering hours of each wafer lot, its wafers, and its first and last day.

    Rows whose note names no lot belong to the lot 'Unknown', which has no wafers.
    """
    note = F.coalesce(strip_ws("task_details"), F.lit(""))
    rows = _both_logs(load(spark, base_dir)).select(
        "*", F.regexp_extract(note, LOT, 1).alias("lot"), F.regexp_extract(note, LOT, 2).alias("wafer"))

    def totals() -> list[Column]:
        return [sum_amounts("tester_hours").alias("tester_hours"), sum_amounts("engineer_hours").alias("engineer_hours")]

    wafers = rows.groupBy("lot", "wafer").agg(*totals(), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    lots = wafers.groupBy("lot").agg(*totals(), F.count(F.nullif("wafer", F.lit(""))).alias("wafers"),
                                     F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    return lots.select(
        F.coalesce(F.nullif("lot", F.lit("")), F.lit(UNKNOWN)).alias("lot"),
        *[amount_value(F.col(c)).alias(c) for c in ("tester_hours", "engineer_hours")],
        "wafers", "first_day", "last_day").orderBy("lot")


def task_kinds(spark: SparkSession, base_dir: str, min_share: float = 0.005) -> DataFrame:
    """Recurring kinds of work, learned from the notes of both logs, with their hours.

    A note's wording is the note without its lot, folded, with every number as '#'. A wording
    of at least `min_share` of all entries with a note is a kind. Any other note counts for
    each kind that it mentions, its hours shared equally, or for 'Other'; entries without a
    note count for 'Unknown'. So the kinds' hours add up to each log's total.
    Output: kind, tester_hours, engineer_hours, entries (a shared entry counts for each kind).
    """
    wording = F.regexp_replace(F.regexp_replace(fold_label(clean_note("task_details")), _LOT_PREFIX, ""), "[0-9]+", "#")
    wordings = _both_logs(load(spark, base_dir)).groupBy(F.nullif(wording, F.lit("")).alias("wording")).agg(
        *[sum_amounts(c).alias(c) for c in ("tester_hours", "engineer_hours")],
        F.count(F.lit(1)).alias("entries"))
    wordings = store(spark, wordings, "task_wordings")
    noted = wordings.where(F.col("wording").isNotNull())
    total = noted.agg(F.sum("entries")).first()[0] or 0
    # At most 1 / min_share wordings can have that share, however large the logs are.
    kinds = [r["wording"] for r in noted.where(F.col("entries") >= min_share * total).select("wording").collect()]

    known = F.array(*[F.lit(k) for k in kinds]).cast("array<string>")
    named = F.filter(known, lambda k: F.contains("wording", k))
    found = (F.when(F.col("wording").isNull(), F.array(F.lit(UNKNOWN)))
             .when(F.array_contains(known, F.col("wording")), F.array("wording"))
             .when(F.size(named) == 0, F.array(F.lit(OTHER))).otherwise(named))
    shares = wordings.withColumn("found", found).select(
        F.explode("found").alias("kind"), "entries",
        *[share_amount(F.col(c), F.size("found")).alias(c) for c in ("tester_hours", "engineer_hours")])
    return shares.groupBy("kind").agg(
        *[amount_value(sum_amounts(c)).alias(c) for c in ("tester_hours", "engineer_hours")],
        F.sum("entries").alias("entries")).orderBy(F.col("tester_hours").desc(), "kind")
