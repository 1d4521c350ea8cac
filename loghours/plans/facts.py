"""Building clean logs and allocated facts from a folder of landed tables.

The chain is: scan (only the needed columns) -> clean and month filter -> drop repeated
deliveries (one shuffle on file_id, row_seq) -> landing time of the file (broadcast
lookup, size checked) -> allocation (narrow) -> team (broadcast lookup, size checked).
The facts themselves are never shuffled until a result groups them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from loghours.operators.allocate import allocate
from loghours.operators.clean import clean_log
from loghours.operators.joins import join_lookup
from loghours.operators.summarize import first_seen, known_rank
from loghours.operators.teams import assign_team
from loghours.sources.tables import ENGINEER, TESTER, LogSpec, Tables


def file_order(files: DataFrame) -> DataFrame:
    """(file_id, file_rank): a number that orders files by landing time, then file_id.

    A distributed sort followed by monotonically increasing ids: the ids grow with the
    sort order across partitions, so no single task ever sees the whole file list.
    """
    return (
        files.select("file_id", "modified_at")
        .dropDuplicates(["file_id"])
        .orderBy("modified_at", "file_id")
        .select("file_id", F.monotonically_increasing_id().alias("file_rank"))
    )


def with_seen(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add `file_rank`, the place of the file in the order of landing, and `seen`, the
    first-appearance order (file landing time, file_id, row_seq)."""
    ranked = join_lookup(df, file_order(files), "file_id", "left")
    return ranked.withColumn("file_rank", known_rank()).withColumn("seen", first_seen())


def clean_frame(tables: Tables, spec: LogSpec, months: Sequence[str] | None = None) -> DataFrame:
    return clean_log(tables.log(spec), spec, months)


def facts_frame(tables: Tables, spec: LogSpec, dims: Sequence[str] | None = None,
                months: Sequence[str] | None = None, seen: bool = False,
                team: bool = True, first: str | None = None) -> DataFrame:
    """Allocated facts of one log.

    dims: the dimensions to allocate (default all three); the others keep their raw text.
    seen: add the first-appearance order used by task lists. team: add the team.
    first: see allocate.
    """
    dims = list(spec.dims if dims is None else dims)
    if team and "requestor" not in dims:
        dims.append("requestor")
    dims = [d for d in spec.dims if d in dims]
    df = clean_frame(tables, spec, months)
    if seen:
        df = with_seen(df, tables.files)
    df = allocate(df, dims, first=first)
    if team:
        df = assign_team(df, tables.roster)
    return df


def facts_table(tables: Tables, spec: LogSpec, months: Sequence[str] | None = None) -> DataFrame:
    """The full facts of one log in their documented column order."""
    return facts_frame(tables, spec, months=months).select(*spec.fact_columns)


def load(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables.load(spark, sf_dir)


__all__ = ["ENGINEER", "TESTER", "clean_frame", "facts_frame", "facts_table", "load", "with_seen"]
