"""Structured Streaming jobs over sheet rows landing as files.

Sheet rows arrive in any order, may be delivered again at any later time, and rows
dated long ago keep arriving. Every job therefore

* drops repeated deliveries with stateful `dropDuplicates` on (file_id, row_seq), with
  no watermark, because no row may be dropped for lateness (the RocksDB state store
  keeps the keys on local disk and snapshots them to the checkpoint);
* aggregates without a watermark in update mode, so a late row revises its old month;
* writes through `UpsertSink`: batch N overwrites folder `batch_id=N` of the sink, so a
  batch replayed after a restart replaces its own output instead of adding to it.
  Reading the sink keeps, per key, the row of the latest batch.

The checkpoint folder records progress; a restarted job resumes after the last
committed batch and neither loses nor double counts rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loghours.functions import AMOUNT, amount, amount_value, sum_amounts, sum_hours
from loghours.operators import kpi as kpi_ops
from loghours.operators.allocate import allocate
from loghours.operators.clean import SHEET_ROW_KEY, clean_rows, reject_reason
from loghours.operators.teams import UNASSIGNED, team_lookup
from loghours.sources.tables import ENGINEER, TESTER, LogSpec

BATCH = "batch_id"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_rows(spark: SparkSession, source_dir: str, spec: LogSpec, max_files: int | None = None) -> DataFrame:
    """Stream of raw sheet rows from parquet files landing in `source_dir`."""
    r = spark.readStream.schema(spec.raw_schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source_dir)


class UpsertSink:
    """A folder of per-batch outputs; the latest batch's row wins per key."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        out = os.path.join(self.path, f"{BATCH}={batch_id}")
        batch.write.mode("overwrite").parquet(out)

    def read(self, spark: SparkSession, schema, before: int | None = None) -> DataFrame:
        """Latest row per key across all committed batches, or those before a batch."""
        full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        df = spark.read.schema(full).parquet(self.path)
        if before is not None:
            df = df.where(F.col(BATCH) < before)
        cols = schema.fieldNames()
        latest = df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[c for c in cols if c not in self.keys]), BATCH).alias("v"))
        return latest.select(*self.keys, *[F.col("v")[c].alias(c) for c in cols if c not in self.keys])


def _run(query_builder, checkpoint: str, sink_fn: Callable, mode: str = "update", name: str | None = None):
    """Start a query that processes everything available now, wait for it and return it."""
    w = query_builder.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(sink_fn).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    return q


def distinct_rows_stream(rows: DataFrame) -> DataFrame:
    """Each (file_id, row_seq) once, whenever and however often it is delivered."""
    return rows.dropDuplicates(SHEET_ROW_KEY)


# ---- exactly-once landing of sheet rows --------------------------------------------

def land_distinct_rows(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                       spec: LogSpec = TESTER) -> None:
    """Append each distinct sheet row to a parquet sink exactly once (file sink + state)."""
    use_rocksdb_state(spark)
    rows = distinct_rows_stream(read_rows(spark, source_dir, spec))
    q = (rows.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_landed_rows(spark: SparkSession, sink_dir: str, spec: LogSpec = TESTER) -> DataFrame:
    return spark.read.schema(spec.raw_schema).parquet(sink_dir)


# ---- monthly tester hours per machine ------------------------------------------------

MONTH_TESTER_KEYS = ["month", "tester"]


def tester_month_hours_stream(rows: DataFrame) -> DataFrame:
    """Exact hour sums per (month, tester) of cleaned, de-duplicated, allocated rows."""
    clean = distinct_rows_stream(clean_rows(rows, TESTER))
    facts = allocate(clean, ["tester"])
    return facts.groupBy("month", "tester").agg(sum_hours().alias("s"))


def run_tester_month_hours(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str) -> None:
    use_rocksdb_state(spark)
    sink = UpsertSink(sink_dir, MONTH_TESTER_KEYS)
    _run(tester_month_hours_stream(read_rows(spark, source_dir, TESTER)), checkpoint, sink.write_batch)


def read_tester_month_hours(spark: SparkSession, sink_dir: str) -> DataFrame:
    schema = T.StructType.fromDDL(f"month string, tester string, s {AMOUNT}")
    latest = UpsertSink(sink_dir, MONTH_TESTER_KEYS).read(spark, schema)
    return latest.select("month", "tester", amount_value(F.col("s")).alias("hours")).orderBy(
        "month", "tester")


# ---- team totals per month from both logs --------------------------------------------

def _tagged_requestor_facts(rows: DataFrame, spec: LogSpec, tag: str) -> DataFrame:
    clean = distinct_rows_stream(clean_rows(rows, spec))
    facts = allocate(clean.select("file_id", "row_seq", "month", "requestor", "hours"), ["requestor"])
    return facts.select("month", "requestor", F.lit(tag).alias("log"), amount("hours").alias("hours"))


def team_month_totals_stream(tester_rows: DataFrame, engineer_rows: DataFrame, roster: DataFrame) -> DataFrame:
    both = _tagged_requestor_facts(tester_rows, TESTER, "t").unionByName(
        _tagged_requestor_facts(engineer_rows, ENGINEER, "e"))
    # Stream-static join against the reduced roster: one team per requestor.
    with_team = both.join(team_lookup(roster), "requestor", "left").withColumn(
        "team", F.coalesce(F.col("__team"), F.lit(UNASSIGNED)))
    return with_team.groupBy("month", "team").agg(
        sum_amounts(F.when(F.col("log") == "t", F.col("hours"))).alias("t"),
        sum_amounts(F.when(F.col("log") == "e", F.col("hours"))).alias("e"))


def run_team_month_totals(spark: SparkSession, tester_dir: str, engineer_dir: str, roster: DataFrame,
                          sink_dir: str, checkpoint: str) -> None:
    use_rocksdb_state(spark)
    sink = UpsertSink(sink_dir, ["month", "team"])
    stream = team_month_totals_stream(read_rows(spark, tester_dir, TESTER),
                                      read_rows(spark, engineer_dir, ENGINEER), roster)
    _run(stream, checkpoint, sink.write_batch)


def read_team_month_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    schema = T.StructType.fromDDL(f"month string, team string, t {AMOUNT}, e {AMOUNT}")
    latest = UpsertSink(sink_dir, ["month", "team"]).read(spark, schema)
    return latest.select(
        "month", "team",
        amount_value(F.col("t")).alias("tester_hours"),
        amount_value(F.col("e")).alias("engineer_hours"),
    ).orderBy("month", "team")


# ---- file quality alerts --------------------------------------------------------------

def file_quality_stream(rows: DataFrame) -> DataFrame:
    """Per file: distinct sheet rows and how many of them cleaning rejects."""
    flagged = rows.select("file_id", "row_seq", reject_reason(TESTER).isNotNull().alias("rejected"))
    distinct = distinct_rows_stream(flagged)
    return distinct.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.sum(F.when(F.col("rejected"), 1).otherwise(0)).alias("rejected_rows"))


QUALITY_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("sheet_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()), T.StructField("rejected_share", T.DoubleType())])
ALERT_SCHEMA = T.StructType([*QUALITY_SCHEMA.fields, T.StructField("raised", T.BooleanType())])


def run_file_quality_alerts(spark: SparkSession, source_dir: str, sink_dir: str, alerts_dir: str,
                            checkpoint: str, threshold: float = 0.05) -> None:
    """Keep per-file counts current, and append an alert when a batch takes a file to the
    threshold (raised) or back below it (not raised)."""
    use_rocksdb_state(spark)
    sink = UpsertSink(sink_dir, ["file_id"])
    alerts = UpsertSink(alerts_dir, ["file_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        state = batch.withColumn("rejected_share", F.col("rejected_rows") / F.col("sheet_rows")).persist()
        sink.write_batch(state, batch_id)
        now = state.withColumn("raised", F.col("rejected_share") >= threshold)
        if batch_id:
            known = alerts.read(batch.sparkSession, ALERT_SCHEMA, before=batch_id)
            now = now.join(known.select("file_id", F.col("raised").alias("before")), "file_id", "left")
        else:
            now = now.withColumn("before", F.lit(False))
        crossed = now.where(F.col("raised") != F.coalesce("before", F.lit(False)))
        alerts.write_batch(crossed.select(*ALERT_SCHEMA.fieldNames()), batch_id)
        state.unpersist()

    _run(file_quality_stream(read_rows(spark, source_dir, TESTER)), checkpoint, write)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Every alert in the order it was given, with the batch that gave it."""
    schema = T.StructType([*ALERT_SCHEMA.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(alerts_dir).orderBy(BATCH, "file_id")


def read_file_quality_alerts(spark: SparkSession, sink_dir: str, threshold: float = 0.05) -> DataFrame:
    """Files whose current rejected share is at or above the threshold."""
    latest = UpsertSink(sink_dir, ["file_id"]).read(spark, QUALITY_SCHEMA)
    return latest.where(F.col("rejected_share") >= threshold).orderBy("file_id")


# ---- KPI summary ------------------------------------------------------------------------

def kpi_parts_stream(tester_rows: DataFrame, engineer_rows: DataFrame) -> DataFrame:
    """Exact sums per (log, month, tester): tester facts per machine, engineering per month."""
    t = allocate(distinct_rows_stream(clean_rows(tester_rows, TESTER)), ["tester"]).select(
        F.lit("t").alias("log"), "month", "tester", amount("hours").alias("hours"))
    e = distinct_rows_stream(clean_rows(engineer_rows, ENGINEER)).select(
        F.lit("e").alias("log"), "month", F.lit("").alias("tester"), amount("hours").alias("hours"))
    return t.unionByName(e).groupBy("log", "month", "tester").agg(sum_amounts("hours").alias("s"))


def run_kpi_summary(spark: SparkSession, tester_dir: str, engineer_dir: str, sink_dir: str,
                    checkpoint: str) -> None:
    use_rocksdb_state(spark)
    sink = UpsertSink(sink_dir, ["log", "month", "tester"])
    stream = kpi_parts_stream(read_rows(spark, tester_dir, TESTER), read_rows(spark, engineer_dir, ENGINEER))
    _run(stream, checkpoint, sink.write_batch)


def read_kpi_summary(spark: SparkSession, sink_dir: str, tester_count: int = 10,
                     utilization: float = kpi_ops.DEFAULT_UTILIZATION) -> DataFrame:
    """The KPI row over every month seen in either log, from the current sums."""
    schema = T.StructType.fromDDL(f"log string, month string, tester string, s {AMOUNT}")
    parts = UpsertSink(sink_dir, ["log", "month", "tester"]).read(spark, schema)
    tester = parts.where(F.col("log") == "t").select("month", "tester", F.col("s").alias("hours"))
    engineer = parts.where(F.col("log") == "e").select("month", F.col("s").alias("hours"))
    return kpi_ops.kpi_summary(tester, engineer, tester_count, utilization)
