"""Mixing sources to target weights by repeating or thinning out their documents.

Words are summed per source, a source's target divided by its size is its repetition
rate, and each document is taken floor(rate) times plus once more with a probability of
the rate's fraction. That draw is a hash of the document, so reruns take the same ones.

Targets: the sources in order of their names (code points, null last) have the weights
5, 2, 1, 5, 2, 1, ... and share 1.5 times all words. No target exceeds twice its
source's size; what is cut off goes to the others by weight, until none is above.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghours.llm.corpus import word_count
from loghours.operators.ranking import rank_by
from loghours.plans.store import store

SEED = 20240229


def source_targets(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """(source, source_size, target), one row per source; documents without words count 0."""
    sizes = docs.select("source", word_count("text").alias("size")).groupBy("source").agg(
        F.sum("size").alias("source_size"))
    ranked = rank_by(sizes, [F.col("source").asc_nulls_last()], "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    sources = store(docs.sparkSession, ranked.select(
        "source", "source_size", (F.col("source_size") * most_repeats).alias("most"),
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight")), "mix_sources")

    # The level is the words per unit of weight; it only rises, so a full source stays full.
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        before = level
        full = F.col("weight") * level >= F.col("most")
        taken, open_weight = sources.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                         F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if open_weight:
            level = max(level, (wanted - taken) / open_weight)
    return sources.select("source", "source_size",
                          F.least("most", F.col("weight") * level).alias("target"))


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents with `source_size`, `target` and `copies`, how often the mix takes each.

    The draw depends on the id and the text: rows that repeat both are taken alike.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    per_source = targets.withColumnRenamed("source", "target_source")
    joined = docs.join(per_source, docs["source"].eqNullSafe(per_source["target_source"]), "left")
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")).drop(
        "target_source")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of `docs`.

    Columns other than doc_id, text and source pass through, whatever their names.
    """
    columns = docs.columns
    rows = docs.select("doc_id", "text", "source", F.struct(*columns).alias("whole_row"))
    taken = with_copies(rows, source_targets(docs)).select(
        "whole_row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return taken.select("whole_row.*")
