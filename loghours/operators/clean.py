"""Cleaning a raw log: missing markers, blank rows, lenient dates and hours, month labels.

A sheet row is kept when it is not blank (date, subject and hours all missing) and its
date is a real calendar date. Every dropped row has a reason, so the rejected rows and
the clean rows together are exactly the distinct sheet rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghours.functions import (
    is_plain_number,
    month_label,
    null_markers,
    parse_hours,
    parse_work_date,
)
from loghours.sources.tables import LogSpec

SHEET_ROW_KEY = ["file_id", "row_seq"]

REASON_BLANK = "blank"
REASON_BAD_DATE = "bad_date"


def distinct_sheet_rows(raw: DataFrame) -> DataFrame:
    """Each (file_id, row_seq) once.

    Rows with equal (file_id, row_seq) are identical copies, so one per key is kept.
    """
    return once(raw)


def once(rows: DataFrame, by: Sequence[str] = SHEET_ROW_KEY) -> DataFrame:
    """Rows without repeated deliveries of a (file_id, row_seq).

    Few rows are repeated, so looking for copies before the shuffle would only hold a whole
    split of the log in memory. Rows are dealt out first and compared afterwards. Dealt out by
    file_id alone, they need no further shuffle to be grouped by file.
    """
    return rows.repartition(*by).dropDuplicates(SHEET_ROW_KEY)


def _blank(spec: LogSpec, cell=null_markers) -> Column:
    return cell("work_date").isNull() & cell(spec.subject).isNull() & cell("hours").isNull()


def reject_reason(spec: LogSpec) -> Column:
    """'blank', 'bad_date' or null (kept) for a raw sheet row."""
    return (
        F.when(_blank(spec), F.lit(REASON_BLANK))
        .when(parse_work_date(null_markers("work_date")).isNull(), F.lit(REASON_BAD_DATE))
    )


def typed_rows(raw: DataFrame, spec: LogSpec, extra: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the non-blank sheet rows; work_date and month are null when the date
    is not valid. Repeated deliveries are still present."""
    labels = [c for c in spec.cells if c not in ("work_date", "hours", "task_details")]
    df = raw.where(~_blank(spec)).select(
        "file_id",
        "row_seq",
        *extra,
        parse_work_date(null_markers("work_date")).alias("__parsed"),
        *[null_markers(c).alias(c) for c in labels],
        parse_hours(null_markers("hours")).alias("hours"),
        null_markers("task_details").alias("task_details"),
    )
    # Filters on a generated column stay above the generator, so each date is parsed once. A
    # filter on the parser's own column would move below it and parse every date again.
    df = df.withColumn("work_date", F.explode_outer(F.array("__parsed")))
    df = df.withColumn("month", month_label("work_date"))
    return df.select("file_id", "row_seq", *extra, *spec.clean_columns[2:])


def keep_dated(df: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Rows with a valid date, in the chosen months (None keeps all; [] keeps none)."""
    df = df.where(F.col("work_date").isNotNull())
    if months is not None:
        df = df.where(F.col("month").isin(list(months)))
    return df


def clean_rows(raw: DataFrame, spec: LogSpec, months: Sequence[str] | None = None,
               extra: Sequence[str] = ()) -> DataFrame:
    """The kept sheet rows, typed, before removing repeated deliveries (for streams,
    where dropping rows early keeps the de-duplication state small)."""
    return keep_dated(typed_rows(raw, spec, extra), months)


def clean_log(raw: DataFrame, spec: LogSpec, months: Sequence[str] | None = None,
              extra: Sequence[str] = (), by: Sequence[str] = SHEET_ROW_KEY) -> DataFrame:
    """The clean log: one row per kept distinct sheet row.

    Columns: file_id, row_seq, work_date (timestamp_ntz), month (yyyy-MM), the label
    cells with markers nulled and unsplit, hours (double, 0 when not a plain number) and
    task_details. `months` keeps only those months (an empty list keeps nothing).

    Everything is filtered before the one shuffle, which removes repeated deliveries by their
    key, so that columns a query does not use are neither read nor shuffled.
    """
    return once(clean_rows(raw, spec, months, extra), by)


def rejected_rows(raw: DataFrame, spec: LogSpec) -> DataFrame:
    """Distinct sheet rows that cleaning drops, with their reason and raw cells as landed."""
    return (
        raw.withColumn("reason", reject_reason(spec))
        .where(F.col("reason").isNotNull())
        .select("file_id", "row_seq", "reason", *spec.cells)
        .distinct()
    )


def row_quality(raw: DataFrame, spec: LogSpec) -> DataFrame:
    """Per raw row: its reject reason, whether its hours are not a plain number, and
    whether any label cell yields the token 'Unknown'."""
    from loghours.functions import yields_unknown

    labels = [c for c in spec.dims]
    return raw.select(
        "file_id",
        "row_seq",
        reject_reason(spec).alias("reason"),
        (~is_plain_number(null_markers("hours"))).alias("zero_hours"),
        F.greatest(*[yields_unknown(null_markers(c)) for c in labels]).alias("unknown_label"),
    )
