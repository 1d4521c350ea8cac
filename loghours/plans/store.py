"""Writing result tables to the shared folder and reading them back.

A job that writes a table returns a DataFrame over the written files, so downstream
work reads the stored result instead of recomputing its lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loghours.session import new_output_path


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> str:
    """Write parquet. With partition columns, rows are first dealt out by them: small values get
    one file each, and a value with very many rows is split over several tasks."""
    writer_df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by) if partition_by else df
    w = writer_df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema and column order of `like`."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def store(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = (),
          path: str | None = None) -> DataFrame:
    """Write `df` as table `name` (a fresh folder unless path is given) and read it back."""
    path = path or new_output_path(spark, name)
    write_table(df, path, partition_by)
    return read_table(spark, path, df)


