"""Column expressions shared by the operators: text rules, parsing, exact sums, calendar."""

from loghours.functions.numbers import (
    AMOUNT,
    EXACT,
    amount,
    amount_descending,
    amount_text,
    amount_to6,
    amount_unrounded,
    amount_value,
    days_in_month,
    hours_of,
    hours_text,
    hours_value,
    month_label,
    month_start,
    months_between_labels,
    round_hours,
    share_amount,
    sum_amounts,
    sum_hours,
    to6,
    with_large,
    zero_if_null,
)
from loghours.functions.parse import is_plain_number, parse_hours, parse_work_date
from loghours.functions.text import (
    MISSING_MARKERS,
    UNKNOWN,
    WHITESPACE,
    clean_note,
    fold_label,
    null_markers,
    split_labels,
    strip_ws,
    yields_unknown,
)

__all__ = [
    "AMOUNT",
    "EXACT",
    "MISSING_MARKERS",
    "UNKNOWN",
    "WHITESPACE",
    "amount",
    "amount_descending",
    "amount_text",
    "amount_to6",
    "amount_unrounded",
    "amount_value",
    "clean_note",
    "days_in_month",
    "fold_label",
    "hours_of",
    "hours_text",
    "hours_value",
    "is_plain_number",
    "month_label",
    "month_start",
    "months_between_labels",
    "null_markers",
    "parse_hours",
    "parse_work_date",
    "round_hours",
    "share_amount",
    "split_labels",
    "strip_ws",
    "sum_amounts",
    "sum_hours",
    "to6",
    "with_large",
    "yields_unknown",
    "zero_if_null",
]
