"""Exact duplicate texts by deterministic naming of their blocks.

A text is cut into blocks of a fixed number of characters. The distinct blocks of the
corpus are sorted and numbered, which turns a text into a list of integer names. Then
adjacent pairs of names are numbered in the same way, level by level, until one name is
left. Two texts end with the same level and name exactly when they are equal.

The sort key of a block is a 128-bit address. Before it is used, the distinct blocks
show that no two of them share an address; if two did, other seeds would be taken. So
the names, not the hash, decide, and only numbers travel after the first shuffle.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghours.llm.corpus import numbered
from loghours.plans.store import store

BLOCK_CHARS = 16_384


def _blocks(text: Column, size: int) -> Column:
    whole = F.coalesce(text, F.lit(""))
    cut = F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(F.length(whole) <= size, F.array(whole)).otherwise(cut)


def _address(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(block, F.lit(seed)).alias("a"), F.xxhash64(F.lit(~seed), block).alias("b"))


def _name_sorted(df: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct rows with increasing integer names, stored."""
    named = df.orderBy(*keys).withColumn("name", F.monotonically_increasing_id())
    return store(df.sparkSession, named, "block_names")


def _name_blocks(docs: DataFrame, size: int) -> tuple[int, DataFrame]:
    """A seed under which addresses tell all blocks apart, and (a, b, name)."""
    for seed in count():
        distinct = docs.select(F.explode(_blocks(F.col("text"), size)).alias("block")).select(
            _address(F.col("block"), seed).alias("at"), "block").distinct()
        named = _name_sorted(distinct.groupBy("at.a", "at.b").agg(F.count(F.lit(1)).alias("blocks")), ["a", "b"])
        if named.where("blocks > 1").isEmpty():
            return seed, named.drop("blocks")


def exact_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of `docs` (row_id, doc_id, text): row_id, doc_id, text_sha256, keep_id,
    group_size, kept.

    Null texts count as empty and are equal to empty texts. The row with the largest
    doc_id of a group is kept, null being smallest; among rows that repeat that doc_id,
    the one with the smallest row_id.
    """
    spark = docs.sparkSession
    seed, names = _name_blocks(docs, block_chars)
    rows = store(spark, docs.select(
        "row_id", "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_chars), lambda b: _address(b, seed)).alias("blocks")), "block_lists")

    parts = rows.select("row_id", F.size("blocks").alias("left"), F.posexplode("blocks").alias("pos", "at")).select(
        "row_id", "left", "pos", "at.a", "at.b").join(names, ["a", "b"]).select("row_id", "left", "pos", "name")
    most = rows.agg(F.max(F.size("blocks"))).first()[0] or 0
    whole, level = [], 0
    while True:
        if most > 1:
            parts = store(spark, parts, "named_parts")
        whole.append(parts.where("left = 1").select("row_id", F.lit(level).alias("level"), "name"))
        if most <= 1:
            break
        side = F.col("pos") % 2
        pairs = parts.where("left > 1").groupBy("row_id", "left", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("second"))
        names = _name_sorted(pairs.select("first", "second").distinct(), ["first", "second"])
        parts = pairs.join(names, ["first", "second"]).select(
            "row_id", F.ceil(F.col("left") / 2).alias("left"), "pos", "name")
        most, level = (most + 1) // 2, level + 1

    identity = whole[0]
    for more in whole[1:]:
        identity = identity.unionByName(more)
    named = store(spark, rows.drop("blocks").join(identity, "row_id"), "text_names")
    # Stored, so that the join can split the rows of a text that very many documents have.
    groups = store(spark, named.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", (-F.col("row_id")).alias("back"))).alias("keep"),
        F.count(F.lit(1)).alias("group_size")), "text_groups")
    return named.join(groups, ["level", "name"]).select(
        "row_id", "doc_id", "text_sha256", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == -F.col("keep.back")).alias("kept"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text no kept row has, with the columns of `docs`."""
    rows = numbered(docs)
    number = rows.columns[-1]
    groups = exact_groups(rows.select(F.col(number).alias("row_id"), "doc_id", "text"))
    kept = groups.where("kept").select(F.col("row_id").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)
