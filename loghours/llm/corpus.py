"""What the corpus jobs share: reading documents, the word pattern, stable row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loghours.plans.store import store

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return. In Python, bytes.split() cuts at exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_count(text: str | Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a unique number each in a last column, whose name is new. They are stored so
    that every later read sees the same numbers, also after executors were lost."""
    name = "row_number_in_corpus"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    rows = docs.withColumn(name, F.monotonically_increasing_id())
    return store(docs.sparkSession, rows, "numbered_rows")
