"""Data-quality views: per-file scores of each sheet and a status per landed workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghours.operators.clean import REASON_BAD_DATE, REASON_BLANK, SHEET_ROW_KEY, row_quality
from loghours.operators.joins import join_lookup
from loghours.sources.tables import ENGINEER, TESTER, LogSpec


def file_quality(raw: DataFrame, files: DataFrame, spec: LogSpec) -> DataFrame:
    """Per file_id of `files` with at least one row of this log.

    landed_rows counts every delivered row; the other counts are over distinct sheet
    rows: blank_rows + bad_date_rows + kept_rows = sheet_rows. zero_hours_rows and
    unknown_label_rows are counted over kept rows.
    Two aggregations: per sheet row (spreads a hot file over many tasks), then per file
    (map-side partial sums, so each task ships one row per file).
    """
    # Copies of a sheet row are identical, so their flags are too: grouping by the key
    # and the flags keeps one row per sheet row on the hash-aggregation path.
    per_row = (
        row_quality(raw, spec)
        .groupBy(*SHEET_ROW_KEY, "reason", "zero_hours", "unknown_label")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    kept = F.col("reason").isNull()

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per_file = per_row.groupBy("file_id").agg(
        F.sum("copies").cast("bigint").alias("landed_rows"),
        F.count(F.lit(1)).cast("bigint").alias("sheet_rows"),
        n(F.col("reason") == REASON_BLANK).alias("blank_rows"),
        n(F.col("reason") == REASON_BAD_DATE).alias("bad_date_rows"),
        n(kept).alias("kept_rows"),
        n(kept & F.col("zero_hours")).alias("zero_hours_rows"),
        n(kept & F.col("unknown_label")).alias("unknown_label_rows"),
    )
    paths = files.select("file_id", "path").dropDuplicates(["file_id"])
    return join_lookup(per_file, paths, "file_id", "inner").select(
        "file_id", "path", "landed_rows", "sheet_rows", "blank_rows", "bad_date_rows", "kept_rows",
        "zero_hours_rows", "unknown_label_rows",
    )


def _missing(files_col: str, spec: LogSpec) -> F.Column:
    required = F.array(*[F.lit(c) for c in spec.columns])
    present = F.array_contains(F.col("sheet_names"), spec.sheet)
    cols = F.coalesce(F.col(files_col), F.array().cast("array<string>"))
    missing = F.transform(F.array_except(required, cols), lambda c: F.concat(F.lit(spec.sheet + ": "), c))
    return F.when(F.coalesce(present, F.lit(False)), missing).otherwise(F.array().cast("array<string>"))


def workbook_status(files: DataFrame) -> DataFrame:
    """Status per workbook: 'unreadable' when it could not be opened, else 'missing_sheet'
    when a required sheet is absent, else 'missing_columns' when a required sheet lacks a
    required column, else 'ok'. missing_columns lists 'SHEET: COLUMN' of present sheets."""
    missing = F.array_sort(F.concat(_missing("tester_columns", TESTER), _missing("engineer_columns", ENGINEER)))
    has_both = F.array_contains(F.col("sheet_names"), TESTER.sheet) & F.array_contains(
        F.col("sheet_names"), ENGINEER.sheet
    )
    status = (
        F.when(F.col("sheet_names").isNull(), F.lit("unreadable"))
        .when(~has_both, F.lit("missing_sheet"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
        .otherwise(F.lit("ok"))
    )
    return files.select("file_id", "path", status.alias("status"), missing.alias("missing_columns"))
