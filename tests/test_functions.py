"""Scalar rules: missing markers, dates, hours, label tokens, rounding and calendars."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loghours.functions import (
    clean_note,
    days_in_month,
    fold_label,
    hours_text,
    hours_value,
    null_markers,
    parse_hours,
    parse_work_date,
    split_labels,
)


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("cell,expected", [
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("2024/1/5", dt.datetime(2024, 1, 5)),
    ("1/5/2024", dt.datetime(2024, 1, 5)),
    ("2024-08-26 06:30:00", dt.datetime(2024, 8, 26, 6, 30)),
    ("2024-1-5 7:05", dt.datetime(2024, 1, 5, 7, 5)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2024-02-30", None), ("2023-02-29", None), ("31/31/2024", None), ("45296", None),
    ("TBD", None), ("?", None), ("", None), (None, None), ("2024-01-05 24:00", None),
    ("2024-01/05", None), (" 2024-01-05", None),
])
def test_parse_work_date(spark, cell, expected):
    assert one(spark, parse_work_date, cell) == expected


@pytest.mark.parametrize("cell,expected", [
    ("8", 8.0), ("7.5", 7.5), ("12.0", 12.0), ("2e0", 2.0), ("1e2", 100.0), (" 3 ", 3.0),
    ("-2", -2.0), ("+4.25", 4.25), (" 5　", 5.0),
    ("abc", 0.0), ("2h", 0.0), ("1,200", 0.0), ("NaN", 0.0), ("inf", 0.0), ("—", 0.0), ("", 0.0),
    ("1d", 0.0), (None, 0.0), ("1e400", 0.0),
])
def test_parse_hours(spark, cell, expected):
    assert one(spark, parse_hours, cell) == expected


@pytest.mark.parametrize("cell,expected", [
    ("T1/T2", ["T1", "T2"]),
    (" T3 //\n T1 ", ["T3", "T1"]),
    ("T2/T2/T3", ["T2", "T2", "T3"]),
    ("T1/nan", ["T1", "nan"]),
    ("T1 T2", ["T1 T2"]), ("Cy-Lin", ["Cy-Lin"]), ("A、B", ["A、B"]), ("A，B", ["A，B"]),
    ("\tT1 ", ["T1"]), ("　T1", ["T1"]),
    (" /;, ", ["Unknown"]), ("", ["Unknown"]), (None, ["Unknown"]),
    ("a;\r\nb", ["a", "b"]), (";a  b , c　/ /　$1\\ ", ["a  b", "c", "$1\\"]),
])
def test_split_labels(spark, cell, expected):
    assert one(spark, split_labels, cell) == expected


@pytest.mark.parametrize("cell,expected", [
    ("N/A", None), ("nan", None), ("None", None), ("NULL", None), ("#N/A", None), ("", None),
    ("null", None), ("n/a", None), (" N/A", " N/A"), ("Nan", "Nan"), ("T1/nan", "T1/nan"),
])
def test_null_markers(spark, cell, expected):
    assert one(spark, null_markers, cell) == expected


def test_clean_note(spark):
    assert one(spark, clean_note, "  Burn-in 　") == "Burn-in"
    assert one(spark, clean_note, " \t ") is None
    assert one(spark, clean_note, None) is None


@pytest.mark.parametrize("value,number,text", [
    ("0.125", 0.12, "0.12"), ("0.375", 0.38, "0.38"), ("26.5", 26.5, "26.50"), ("-2", -2.0, "-2.00"),
    ("-0.004", 0.0, "0.00"), ("1234567.891", 1234567.89, "1234567.89"),
])
def test_rounding(spark, value, number, text):
    df = spark.createDataFrame([(value,)], "v string").select(F.col("v").cast("decimal(38,14)").alias("v"))
    row = df.select(hours_value(F.col("v")).alias("n"), hours_text(F.col("v")).alias("t")).first()
    assert (row["n"], row["t"]) == (number, text)


@pytest.mark.parametrize("month,days", [("2024-02", 29), ("2023-02", 28), ("2024-01", 31), ("2024-04", 30)])
def test_days_in_month(spark, month, days):
    assert one(spark, days_in_month, month) == days


def test_fold_label(spark):
    assert one(spark, fold_label, "Ana  Lee") == "ana lee"
    assert one(spark, fold_label, "ANA　LEE") == "ana lee"
