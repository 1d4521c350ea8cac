"""Taking in a folder of uploaded workbooks, each file once.

The folder of announcements, which follow_uploads watches, is also the memory of what was
taken: a workbook is announced after its sheet rows are stored. A run that stops before that
decodes the workbook again and replaces the same parts, so no row is lost or doubled. A file
that was overwritten has a new landing time and counts as a new upload of its path.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghours.plans.store import store
from loghours.sources.parts import PartTable, log_by_file
from loghours.sources.tables import LOGS
from loghours.sources.workbooks import decode_workbooks, list_workbooks, log_rows

ANNOUNCED = "path string, file_id bigint, modified_at timestamp_ntz"


def problems_table(log_dir: str) -> PartTable:
    """What is wrong with the workbooks taken in: log (null for the whole file) and problem."""
    return PartTable(f"{log_dir}/problems", "file_id bigint, log string, problem string", "file_id")


def new_workbooks(spark: SparkSession, folder: str, announcements: str) -> DataFrame:
    """path, file_id and modified_at of the workbooks not yet announced. Opens none of them."""
    spark.createDataFrame([], ANNOUNCED).write.mode("ignore").parquet(announcements)  # where there is no folder yet
    taken = spark.read.schema(ANNOUNCED).parquet(announcements).select("file_id")
    return list_workbooks(spark, folder).select("path", "file_id", "modified_at").join(taken, "file_id", "left_anti")


def take_in_workbooks(spark: SparkSession, folder: str, log_dir: str, announcements: str, batch: int = 1000) -> int:
    """Store the sheet rows of new workbooks under `folder` in the logs by file, and announce
    them. Returns how many there were.

    Workbooks are taken oldest first, `batch` at a time; only their paths pass through the
    driver. Damaged ones are announced too, with their faults in problems_table. One run at a
    time may write to a folder of logs.
    """
    count = 0
    while files := new_workbooks(spark, folder, announcements).orderBy("modified_at", "path").limit(batch).collect():
        found = spark.createDataFrame(files, "file_id bigint, path string, modified_at timestamp_ntz")
        workbooks = list_workbooks(spark, [_literal(f["path"]) for f in files])
        # A file overwritten since it was listed is left to the next batch, under its new id.
        decoded = store(spark, decode_workbooks(workbooks.join(F.broadcast(found.select("file_id")), "file_id", "left_semi")), "decoded")
        for spec in LOGS.values():
            log_by_file(log_dir, spec).replace(log_rows(decoded, spec))
        problems_table(log_dir).replace(decoded.where("problem is not null"))
        found.select("path", "file_id", "modified_at").coalesce(1).write.mode("append").parquet(announcements)
        count += len(files)
    return count


def _literal(path: str) -> str:
    """A path in which no character stands for others, as in 'hours [1].xlsx'."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
