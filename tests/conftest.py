"""Shared fixtures: one local Spark session and a small hand-made set of landed tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loghours.sources.tables import (
    ENGINEER,
    TEAM_ROSTER_SCHEMA,
    TESTER,
    WORKBOOK_FILES_SCHEMA,
)


@pytest.fixture(scope="session")
def spark():
    from loghours.session import build_session, shared_dir

    s = build_session("local[4]", 8, app_name="loghours-tests")
    s.sparkContext.setLogLevel("ERROR")
    shared_dir(s)
    yield s
    s.stop()


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


# Work logs invented for the tests: two workbooks, a.xlsx landed before b.xlsx.
# Rows: file, row_seq, date, subject, hours, third cell, requestor, note.
TESTER_ROWS = [
    ("a.xlsx", 5, "2024-01-05", "T1/T2", "12", "25,85", "Ana;Bo", "Lot A"),
    ("a.xlsx", 6, "2024-01-20", "T1", "10", "25", "Ana", "Burn-in"),
    ("a.xlsx", 7, "2024-01-31", "T2/T2/T3", "9", "-40", "Cy-Lin", "Lot A"),
    ("a.xlsx", 8, "2024-02-29", None, "4", None, None, None),
    ("a.xlsx", 9, "2024-02-10", " T3 //\n T1 ", "abc", "85", "Dee", "Retest"),
    ("a.xlsx", 10, "not a date", "T1", "99", "25", "Ana", "Dropped"),
    ("a.xlsx", 11, None, None, None, "25", "Ana", "Note only"),
    ("b.xlsx", 5, "2024-02-11", "T1", "-2", "25", "Bo", "Correction"),
    ("b.xlsx", 6, "2024-01-20", "T1", "10", "25", "Ana", "Burn-in"),
    ("b.xlsx", 7, "2024-02-12", " /;, ", "1", "25/85/125", "ana", "  "),
    ("b.xlsx", 8, "2024-01-21", "T1", "0.5", "25", "Ana", "Burn-in "),
]

ENGINEER_ROWS = [
    ("a.xlsx", 2, "2024-01-05", "Eve/Fay", "6", "T1", "Ana", "Setup"),
    ("a.xlsx", 3, "2024-01-06", "Eve", "3", "T1,T2", "Bo", "Debug"),
    ("a.xlsx", 4, None, "Eve", "8", "T1", "Ana", "Dropped"),
    ("b.xlsx", 2, "2024-03-01", "\tFay", "2.5", None, "Dee", None),
    ("b.xlsx", 3, "2024-03-02", "Eve、Fay", "0.25", "T1;T2", "Cy-Lin", "校正"),
]

FILE_IDS = {"a.xlsx": 1, "b.xlsx": 2}

ROSTER_ROWS = [("Ana", "CSO", 1), ("Bo", "Gchip", 2), ("Cy-Lin", "Gchip", 2)]


def _files_rows():
    base = dt.datetime(2024, 3, 5, 8, 0, 0)
    out = []
    for name, fid in FILE_IDS.items():
        out.append((fid, f"/uploads/{name}", base + dt.timedelta(days=fid), 1000 * fid, "u.test",
                    ["Tester Hours", "Engineering Hours"], list(TESTER.columns), list(ENGINEER.columns)))
    return out


def write_small_tables(spark, folder: str, tester_rows=None, engineer_rows=None, roster_rows=None,
                       files_rows=None) -> str:
    """Write the small landed tables as parquet files named like the real ones."""
    tester_rows = TESTER_ROWS if tester_rows is None else tester_rows
    engineer_rows = ENGINEER_ROWS if engineer_rows is None else engineer_rows

    def log(rows):
        return [(FILE_IDS.get(r[0], r[0]) if isinstance(r[0], str) else r[0], *r[1:]) for r in rows]

    spark.createDataFrame(log(tester_rows), TESTER.raw_schema).write.parquet(
        os.path.join(folder, "tester_entries.parquet"))
    spark.createDataFrame(log(engineer_rows), ENGINEER.raw_schema).write.parquet(
        os.path.join(folder, "engineer_entries.parquet"))
    spark.createDataFrame(ROSTER_ROWS if roster_rows is None else roster_rows,
                          TEAM_ROSTER_SCHEMA).write.parquet(os.path.join(folder, "team_roster.parquet"))
    spark.createDataFrame(_files_rows() if files_rows is None else files_rows,
                          WORKBOOK_FILES_SCHEMA).write.parquet(os.path.join(folder, "workbook_files.parquet"))
    return folder


@pytest.fixture(scope="session")
def small_dir(spark, tmp_path_factory):
    return write_small_tables(spark, str(tmp_path_factory.mktemp("small")))
