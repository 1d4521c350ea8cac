"""Lenient but well-defined parsing of the date and hours cells of a sheet row.

Both parsers are plain Column expressions. They validate the text with a regular
expression first, because Spark's own casts are too generous for this data: a cast
reads '1d' as 1.0, 'NaN' as NaN and a day serial such as '45296' as a year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loghours.functions.text import strip_ws

# Accepted date shapes: yyyy-M-d, yyyy/M/d and M/d/yyyy, each optionally followed by
# one space and H:mm or H:mm:ss. Month, day and hour have one or two digits.
_TIME = r"(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"
_YMD = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}" + _TIME + r"\z"
# The most common shape, which a cast reads as it stands.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + _TIME + r"\z"

# A plain decimal number (after trimming white space): optional sign, digits with an
# optional decimal point anywhere among them ('5.' and '.5' too), optional exponent.
_PLAIN_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_work_date(c: Column | str) -> Column:
    """Timestamp (without zone) of a date cell, or null when it is not a real calendar date.

    Anchored patterns decide the shape. Each shape is then written year first, which a cast reads,
    so that no step is repeated for the year, the month and the day. Impossible dates such as
    2024-02-30, hours above 23, minutes or seconds above 59, bare numbers and any other text
    give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    year_first = F.regexp_replace(c, r"^([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
    return (F.when(c.rlike(_ISO), c.try_cast("timestamp_ntz"))
            .when(c.rlike(_YMD), F.replace(c, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))
            .when(c.rlike(_MDY), year_first.try_cast("timestamp_ntz")))


def is_plain_number(c: Column | str) -> Column:
    """True when the cell is a plain decimal number (see module notes); null cells give false."""
    return F.coalesce(strip_ws(c).rlike(_PLAIN_NUMBER), F.lit(False))


def parse_hours(c: Column | str) -> Column:
    """Hours of a cell: the value of a plain decimal number, else 0. Negatives stay."""
    c = F.col(c) if isinstance(c, str) else c
    value = strip_ws(c).try_cast("double")
    # The value stands in the condition, so that it is worked out once.
    return F.when((F.abs(value) < F.lit(float("inf"))) & is_plain_number(c), value).otherwise(F.lit(0.0))
