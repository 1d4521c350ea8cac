"""Explicit schemas and readers for the landed tables, and the two log layouts.

Each landed workbook contributes rows to two raw logs: machine ("tester") hours and
engineering hours. Their sheet cells arrive as raw text. A `LogSpec` names the
columns of one log, so every operator works on either log.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("length_bytes", T.LongType()),
        T.StructField("uploaded_by", T.StringType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
        T.StructField("tester_columns", T.ArrayType(T.StringType())),
        T.StructField("engineer_columns", T.ArrayType(T.StringType())),
    ]
)

TEAM_ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("requestor", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("priority", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class LogSpec:
    """Layout of one work log.

    subject: the column naming who or what did the work (machine or engineer).
    dims: the multi-valued label columns, in allocation order; hours are shared
        equally across every combination of their tokens.
    cells: the six sheet cells in sheet order, as landed text.
    sheet: the workbook sheet the log comes from; header_row is its 1-based header row.
    columns: sheet header names of the six cells, in the order of `cells`.
    """

    name: str
    table: str
    sheet: str
    header_row: int
    subject: str
    dims: tuple[str, ...]
    cells: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def raw_schema(self) -> T.StructType:
        fields = [T.StructField("file_id", T.LongType()), T.StructField("row_seq", T.LongType())]
        fields += [T.StructField(c, T.StringType()) for c in self.cells]
        return T.StructType(fields)

    @property
    def clean_columns(self) -> list[str]:
        """Column order of the clean log."""
        labels = [c for c in self.cells if c not in ("work_date", "hours", "task_details")]
        return ["file_id", "row_seq", "work_date", "month", *labels, "hours", "task_details"]

    @property
    def fact_columns(self) -> list[str]:
        """Column order of the allocated facts."""
        return [
            "file_id", "row_seq", "work_date", "month", *self.dims, "team", "hours", "task_details",
        ]


# Tester log: sheet 'Tester Hours', header on sheet row 4 (three banner rows above it).
TESTER = LogSpec(
    name="tester",
    table="tester_entries",
    sheet="Tester Hours",
    header_row=4,
    subject="tester",
    dims=("tester", "temperature", "requestor"),
    cells=("work_date", "tester", "hours", "temperature", "requestor", "task_details"),
    columns=("Date", "Tester #", "Tester hours", "TEMP", "Customer Requestor",
             "Lot #wafer / Purpose /Description"),
)

# Engineering log: sheet 'Engineering Hours', header on sheet row 1.
ENGINEER = LogSpec(
    name="engineer",
    table="engineer_entries",
    sheet="Engineering Hours",
    header_row=1,
    subject="engineer",
    dims=("engineer", "tester", "requestor"),
    cells=("work_date", "engineer", "hours", "tester", "requestor", "task_details"),
    columns=("Date", "Name", "ENG hours2", "Tester #", "Customer Requestor",
             "Lot #wafer / Purpose /Description"),
)

LOGS = {"tester": TESTER, "engineer": ENGINEER}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_log(spark: SparkSession, base_dir: str, spec: LogSpec) -> DataFrame:
    """Raw sheet rows of one log, read with an explicit all-text schema."""
    return spark.read.schema(spec.raw_schema).parquet(table_path(base_dir, spec.table))


def read_workbook_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(WORKBOOK_FILES_SCHEMA).parquet(table_path(base_dir, "workbook_files"))


def read_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(TEAM_ROSTER_SCHEMA).parquet(table_path(base_dir, "team_roster"))


def read_inbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded workbooks still to be read: file_id, path, modified_at, content."""
    return spark.read.parquet(table_path(base_dir, "workbook_inbox"))


@dataclass(frozen=True)
class Tables:
    """The landed tables of one folder, read lazily."""

    tester: DataFrame
    engineer: DataFrame
    files: DataFrame
    roster: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Tables":
        return cls(
            tester=read_log(spark, base_dir, TESTER),
            engineer=read_log(spark, base_dir, ENGINEER),
            files=read_workbook_files(spark, base_dir),
            roster=read_roster(spark, base_dir),
        )

    def log(self, spec: LogSpec) -> DataFrame:
        return self.tester if spec is TESTER else self.engineer
