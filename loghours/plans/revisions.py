"""What a re-uploaded workbook changed against the version before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loghours.functions import null_markers, parse_hours
from loghours.operators.clean import reject_reason
from loghours.operators.joins import join_lookup
from loghours.plans.facts import ENGINEER, TESTER, load
from loghours.sources.tables import LogSpec


def version_roles(files: DataFrame) -> DataFrame:
    """Each upload's part in comparing versions of a path: file_id, path, later_id, previous_id,
    is_later. An upload between two others is the later one once and the earlier one once."""
    order = Window.partitionBy("path").orderBy("modified_at", "file_id")
    pairs = files.select("path", F.col("file_id").alias("later_id"), F.lag("file_id").over(order).alias("previous_id"))
    both = F.array(F.struct(F.col("later_id").alias("file_id"), F.lit(True).alias("is_later")),
                   F.struct(F.col("previous_id").alias("file_id"), F.lit(False).alias("is_later")))
    return pairs.where(F.col("previous_id").isNotNull()).select("*", F.inline(both))


def _changes(rows: DataFrame, roles: DataFrame, spec: LogSpec) -> DataFrame:
    clean_hours = F.when(reject_reason(spec).isNull(), parse_hours(null_markers("hours")))
    rows = rows.select("file_id", "row_seq", F.struct(*spec.cells).alias("cells"), clean_hours.alias("clean_hours"))

    def version(is_later: bool) -> Column:
        return F.max(F.when(F.col("is_later") == is_later, F.struct("cells", "clean_hours")))

    sides = join_lookup(rows, roles, "file_id", "inner").groupBy("path", "later_id", "previous_id", "row_seq").agg(
        version(False).alias("before"), version(True).alias("after"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before.cells").eqNullSafe(F.col("after.cells")), "changed"))
    return sides.select(
        F.lit(spec.name).alias("log"), "path", F.col("later_id").alias("file_id"),
        F.col("previous_id").alias("previous_file_id"), "row_seq", change.alias("change"),
        F.col("before.clean_hours").alias("hours_before"), F.col("after.clean_hours").alias("hours_after"),
    ).where(F.col("change").isNotNull())


def workbook_revision_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet row of either log that a re-upload added, removed or changed, with the hours
    it counted for before and after (null where the row is absent or cleaning drops it)."""
    tables = load(spark, base_dir)
    roles = version_roles(tables.files)
    return _changes(tables.tester, roles, TESTER).unionByName(_changes(tables.engineer, roles, ENGINEER))
