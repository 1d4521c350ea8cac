"""The corpus jobs over a folder of tables, with the settings they are run with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghours.llm import (
    byte_pairs,
    collocations,
    digest,
    exact,
    language,
    mixing,
    packing,
    passages,
    quality,
    scoring,
    simhash,
    tokens,
)
from loghours.llm.corpus import documents, word_count


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    docs = documents(spark, folder).select("doc_id", "text", "source")
    sized = docs.withColumn("size", word_count("text"))
    return mixing.with_copies(sized, mixing.source_targets(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    docs = documents(spark, folder).select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    return exact.exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the near-duplicate group it belongs to."""
    return simhash.near_groups(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "fingerprint", "component_id")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return tokens.count_tokens(documents(spark, folder))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document; a fifth of them is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return scoring.score_texts(documents(spark, folder), held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return passages.remove_repeated_passages(documents(spark, folder), with_text=False).drop("kept_text")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, the probability that it is good, and whether to keep it."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(docs, model).select("doc_id", "quality_row.*")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    return language.identify_languages(documents(spark, folder), held_out)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and of an edited copy, and how alike they are."""
    return digest.fingerprint_documents(documents(spark, folder))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ids = F.col("ids")
    return byte_pairs.encode_texts(documents(spark, folder)).select(
        "doc_id", F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_ids(ids), 256).alias("decoded_sha256"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that occur together most above chance."""
    return collocations.collocations(documents(spark, folder))
