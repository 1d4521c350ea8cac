"""Incremental ingest: keep the tester facts table current as workbooks land.

Landed workbooks arrive as manifest rows (one per uploaded file, as in workbook_files)
in a folder watched by a file stream. Each new file_id is processed once: the state of
`dropDuplicates(file_id)` remembers every file already taken, so a manifest delivered
again, or a later upload that reuses a path, never appends the earlier rows twice (a
re-upload has its own file_id and its own rows). Each micro-batch cleans and allocates
the rows of its files and overwrites its own output folder, so a batch replayed after a
restart replaces what it wrote; the checkpoint makes the job resume where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghours.operators.allocate import allocate
from loghours.operators.clean import clean_log
from loghours.operators.joins import join_lookup
from loghours.operators.teams import assign_team
from loghours.sources.tables import TESTER, WORKBOOK_FILES_SCHEMA
from loghours.streaming.jobs import BATCH, use_rocksdb_state

FACT_COLUMNS = [*TESTER.fact_columns, "path"]


def facts_for_files(files: DataFrame, entries: DataFrame, roster: DataFrame) -> DataFrame:
    """Clean and allocate the tester rows of the given files, with each file's path.

    The files are named in the filter, one id each, so that of a log stored by file only theirs
    are read.
    """
    ids = files.select("file_id", "path").dropDuplicates(["file_id"])
    rows = entries.where(F.col("file_id").isin([r["file_id"] for r in ids.select("file_id").collect()]))
    facts = assign_team(allocate(clean_log(rows, TESTER), list(TESTER.dims)), roster)
    return join_lookup(facts, ids, "file_id", "inner").select(*FACT_COLUMNS)


def run_incremental_facts(spark: SparkSession, manifests_dir: str, entries: DataFrame, roster: DataFrame,
                          facts_dir: str, checkpoint: str, max_files: int = 1000) -> None:
    """Process every manifest that has landed and is not yet processed, then stop. `entries` is
    best a log stored by file; at most `max_files` manifests are taken at a time."""
    use_rocksdb_state(spark)
    manifests = spark.readStream.schema(WORKBOOK_FILES_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(manifests_dir)
    new_files = manifests.dropDuplicates(["file_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        out = os.path.join(facts_dir, f"{BATCH}={batch_id}")
        files = batch.select("file_id", "path").persist()
        facts_for_files(files, entries, roster).write.mode("overwrite").parquet(out)
        files.unpersist()

    q = (new_files.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()


def read_facts(spark: SparkSession, facts_dir: str) -> DataFrame:
    """The facts table: every committed batch's rows."""
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("row_seq", T.LongType()),
        T.StructField("work_date", T.TimestampNTZType()), T.StructField("month", T.StringType()),
        T.StructField("tester", T.StringType()), T.StructField("temperature", T.StringType()),
        T.StructField("requestor", T.StringType()), T.StructField("team", T.StringType()),
        T.StructField("hours", T.DoubleType()), T.StructField("task_details", T.StringType()),
        T.StructField("path", T.StringType()), T.StructField(BATCH, T.LongType()),
    ])
    return spark.read.schema(schema).parquet(facts_dir).select(*FACT_COLUMNS)


__all__ = ["facts_for_files", "read_facts", "run_incremental_facts"]
