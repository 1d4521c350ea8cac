"""Exact sums and repeatable rounding of hours, plus calendar arithmetic on month labels.

Shares such as thirds put many sums on a rounding tie, where the order of floating-point
addition would decide the result, and Spark adds in partition order. Every sum here is
therefore taken over a fixed-scale decimal, which is associative: the same rows give
the same total on any partitioning and cluster size.

Hours are cells that people type, so a slip can name a number too large for that decimal. An
amount keeps such cells apart: it is a struct of an exact decimal, which all ordinary cells
add up in, and a double for the few large ones, null where there are none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Fixed-point type for summing hour shares: 14 decimals keep a third exact far past
# the 6 decimals that comparisons use; 24 integer digits leave room for any real total and
# for absurd cells such as 1e20.
EXACT = "decimal(38,14)"


# Cells from here on go to an amount's `large` part. A million just below it still fit the decimal.
LARGE = 1e18
AMOUNT = f"struct<exact: {EXACT}, large: double>"


def amount(c: Column | str) -> Column:
    """The amount of one cell of hours, a double."""
    c = F.col(c) if isinstance(c, str) else c
    is_large = F.abs(c) >= LARGE
    return _amount(F.when(is_large, F.lit(0.0)).otherwise(c).cast(EXACT), F.when(is_large, c))


def sum_amounts(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Aggregate: the sum of amounts; null ones do not count, and without any it is 0."""
    c = F.col(c) if isinstance(c, str) else c
    exact, large = (s if over is None else s.over(over) for s in (F.sum(c["exact"]), F.sum(c["large"])))
    return _amount(zero_if_null(exact), large)


def hours_of(df: DataFrame) -> Column:
    """The column `hours` as amounts, be they single cells or sums of earlier cells."""
    return F.col("hours") if isinstance(df.schema["hours"].dataType, StructType) else amount("hours")


def sum_hours(c: Column | str = "hours") -> Column:
    """Aggregate: the amount of many cells of hours."""
    return sum_amounts(amount(c))


def share_amount(c: Column, n: Column) -> Column:
    """One of `n` equal shares of an amount."""
    return _amount((c["exact"] / n).cast(EXACT), c["large"] / n)


def amount_value(c: Column) -> Column:
    """An amount rounded once to 2 decimals with ties to even, as a double."""
    return with_large(hours_value(c["exact"]), c)


def amount_text(c: Column) -> Column:
    """An amount written with exactly two decimals and no thousands separator."""
    return F.when(c["large"].isNull(), hours_text(c["exact"])).otherwise(
        F.call_function("format_number", amount_value(c), F.lit("0.00")))


def amount_to6(c: Column) -> Column:
    """An amount rounded to 6 decimals, the precision used for comparisons, as a double."""
    return with_large(to6(c["exact"]), c)


def amount_unrounded(c: Column) -> Column:
    """An amount as a double."""
    return with_large(c["exact"], c)


def amount_descending(c: Column) -> tuple[Column, Column]:
    """Keys that put the largest amount first and tie those equal to 6 decimals."""
    return -F.coalesce(c["large"], F.lit(0.0)), -to6(c["exact"])


def with_large(exact: Column, c: Column) -> Column:
    """`exact`, worked out from the exact part of amount `c`, plus its large part, as a double."""
    return exact.cast("double") + F.coalesce(c["large"], F.lit(0.0))


def _amount(exact: Column, large: Column) -> Column:
    return F.named_struct(F.lit("exact"), exact, F.lit("large"), large)


def to6(c: Column) -> Column:
    """An exact sum rounded to 6 decimals: the precision used for comparisons."""
    return F.round(c, 6)


def round_hours(c: Column) -> Column:
    """An exact sum rounded once to 2 decimals with ties to even, as a decimal."""
    return F.bround(F.round(c, 6), 2)


def hours_value(c: Column) -> Column:
    """An exact sum rounded once to 2 decimals with ties to even, as a double."""
    return round_hours(c).cast("double")


def hours_text(c: Column) -> Column:
    """A rounded sum written with exactly two decimals and no thousands separator."""
    return round_hours(c).cast("decimal(38,2)").cast("string")


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(EXACT))


def month_label(ts: Column | str) -> Column:
    """Calendar month of a timestamp as yyyy-MM."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")


def month_start(month: Column | str) -> Column:
    """First day of a yyyy-MM label, as a date."""
    month = F.col(month) if isinstance(month, str) else month
    return F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")


def days_in_month(month: Column | str) -> Column:
    """Length of a yyyy-MM month in days, leap years counted."""
    return F.dayofmonth(F.last_day(month_start(month)))


def months_between_labels(earlier: Column | str, later: Column | str) -> Column:
    """Whole calendar months from one yyyy-MM label to another (2024-01 to 2024-03 is 2)."""
    e = month_start(earlier)
    lt = month_start(later)
    return ((F.year(lt) - F.year(e)) * 12 + F.month(lt) - F.month(e)).cast("int")
