"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the stage before it left, and the folder with the
other tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loghours.llm import exact, mixing, packing, quality, simhash
from loghours.llm.corpus import documents
from loghours.plans.store import store


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic or of low quality."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link."""
    return simhash.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the documents of each source until it has its share."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`; each one's result is stored for the next."""
    result = documents(spark, folder)
    for i, (name, stage) in enumerate(STAGES):
        result = stage(spark, result, folder)
        if i + 1 < len(STAGES):
            result = store(spark, result, name)
    return result
