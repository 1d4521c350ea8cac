"""The trie of all conversations: which beginnings they share, and what sharing saves.

A beginning is known by a digest of its turns. Most turns lie past the point where a
conversation goes its own way, and need no comparison with others. A count-min sketch of all
digests shows which: it never counts too low, so an estimate of one proves that no other
conversation has that beginning. The nodes behind such a one are worked out where they are.
Only beginnings that may be shared are shuffled and grouped exactly; where the sketch is too
full to prove anything, more of them are, and the result is the same.

Each node belongs to the smallest of its conversations, so a conversation owns the end of its
path. What lies below a node is then a sum over its conversations of what each one owns, and
no pass over the levels of the trie is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loghours.plans.store import store

DIGEST_BYTES = 16
ROOT = bytes(DIGEST_BYTES)
# The sketch has four rows of counters, about eight for each beginning. One bit of each counter
# goes to every task, at most 8 MB in all.
ROWS, ROOMY, MOST_WIDTH = 4, 8, 2**24
SLICE = 2**16
# So many numbers of conversations are joined before their node's digest is worked out.
IDS_A_TEXT = 1024
PATHS = "conv_id bigint, depth bigint, digest binary, above binary, chars bigint, last boolean"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation and beginning, the empty one included: its digest, the one it
    extends, the characters of its last turn, and whether the conversation ends there.

    Texts stay where they are: only digests of turns are sorted, and read one at a time.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.select("conv_id", "turn", F.length(text).cast("bigint").alias("chars"), F.unhex(
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("said"))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, depth = None, ROOT, 0
        held: list[tuple] = []  # the last one waits until it is known whether its conversation goes on
        for batch in batches:
            for conv, said, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "chars")), strict=True):
                if conv != now:
                    if held:
                        held[-1] = (*held[-1][:5], True)
                    now, digest, depth = conv, ROOT, 0
                    held.append((conv, 0, ROOT, None, 0, False))
                above, depth = digest, depth + 1
                digest = hashlib.blake2b(above + said, digest_size=DIGEST_BYTES).digest()
                held.append((conv, depth, digest, above, chars, False))
            if len(held) > 1:
                yield _batch(held[:-1])
                held = held[-1:]
        if held:
            yield _batch([(*held[0][:5], True)])

    return known.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said").select(
        "conv_id", "said", "chars").mapInArrow(paths, PATHS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      ["conv_id", "depth", "digest", "above", "chars", "last"])


def _places(digests: pa.Array, width: int) -> np.ndarray:
    """The counter of each digest in each row of the sketch. A digest is as good as random."""
    parts = np.frombuffer(b"".join(digests.to_pylist()), np.uint32).reshape(-1, ROWS)
    return parts % np.uint32(width) + np.arange(ROWS, dtype=np.uint32) * np.uint32(width)


def shared_counters(paths: DataFrame, width: int) -> np.ndarray:
    """Bits of the count-min sketch of all digests: whether a counter is over one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [_places(b.column("digest"), width).ravel() for b in batches]
        place, times = np.unique(np.concatenate(seen) if seen else np.zeros(0, np.uint32), return_counts=True)
        edges = np.flatnonzero(np.diff(place // SLICE)) + 1
        for at, n in zip(np.split(place, edges), np.split(times, edges), strict=True):
            if len(at):
                counters = np.zeros(SLICE, np.uint8)
                counters[at % SLICE] = np.minimum(n, 2)
                yield pa.RecordBatch.from_arrays([pa.array([at[0] // SLICE], pa.int32()),
                                                  pa.array([pa.compress(counters.tobytes(), "zstd", asbytes=True)])], ["slice", "counters"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = np.frombuffer(pa.decompress(packed, SLICE, "zstd", asbytes=True), np.uint8)
                sums[at] = np.minimum(sums.get(at, 0) + own, 2).astype(np.uint8)
        for at, counters in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(counters > 1).tobytes()])], ["slice", "counters"])

    schema = "slice int, counters binary"
    bits = np.zeros(ROWS * width // 8, np.uint8)
    for row in paths.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        bits[row["slice"] * SLICE // 8:(row["slice"] + 1) * SLICE // 8] = np.frombuffer(row["counters"], np.uint8)
    return bits


def _proven(paths: DataFrame, bits: np.ndarray, width: int) -> DataFrame:
    """`paths` with `tail`: whether a beginning and the one it extends are proven to be in no
    other conversation."""
    def single(digests: pa.Array) -> np.ndarray:
        at = _places(digests, width)
        return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 0).any(axis=1)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = batch.column("above")
            tail = single(batch.column("digest")) & single(above.fill_null(ROOT)) & above.is_valid().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tail)], [*batch.schema.names, "tail"])

    return paths.mapInArrow(screen, f"{PATHS}, tail boolean")


def _ends(rows: DataFrame) -> DataFrame:
    """For each digest the SHA-256 of its conversations' numbers, ascending, with commas between.

    Numbers are joined in ranges, which many tasks share; one task reads a node's ranges in
    order and never holds more than one of them.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha, out = None, hashlib.sha256(), []
        for batch in batches:
            for digest, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest != now:
                    if now is not None:
                        out.append((now, sha.hexdigest()))
                    now, sha = digest, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
        if now is not None:
            out.append((now, sha.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["digest", "ends_sha256"])

    stretch = F.floor(F.col("conv_id") / IDS_A_TEXT).alias("stretch")
    texts = rows.groupBy("digest", stretch).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return texts.repartition("digest").sortWithinPartitions("digest", "stretch").select("digest", "ids").mapInArrow(
        digests, "digest binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    conv_id: the smallest conversation with it; depth: its turns; parent_conv_id: conv_id of the
    beginning one turn shorter; n_convs: conversations with it; n_children: beginnings one turn
    longer; n_leaves: those of its continuations, itself included, that nothing continues;
    saved_tokens: over the same ones, characters of the last turn that need not be stored again;
    ends_sha256: digest of the conversations that end there.

    Turns are in order of `turn`, null first. Null roles and texts are empty. `without_turns` has
    the conv_id of conversations that are empty.
    """
    spark = turns.sparkSession
    paths = conversation_paths(turns)
    if without_turns is not None:
        paths = paths.unionByName(without_turns.select(
            "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("digest"), F.lit(None).cast("binary").alias("above"),
            F.lit(0).cast("bigint").alias("chars"), F.lit(True).alias("last")))
    paths = store(spark, paths, "conversation_paths")
    width = width or min(MOST_WIDTH, max(SLICE, 2 ** ceil(log2(ROOMY * max(1, paths.count())))))
    screened = _proven(paths, shared_counters(paths, width), width)

    none = F.sha2(F.lit(""), 256)
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    tails = screened.where("tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), (~F.col("last")).cast("bigint").alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256"))

    rest = screened.where(~F.col("tail")).select("conv_id", "depth", "digest", "chars", "last")
    # Stored, so that the join can split a beginning that very many conversations have.
    groups = store(spark, rest.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("owner"), F.min("last").alias("leaf")), "conversation_groups")
    conv = Window.partitionBy("conv_id")
    in_order = conv.orderBy("depth")
    owned = F.col("owner") == F.col("conv_id")
    worth = F.when(owned, (F.col("n") - 1) * F.col("chars")).otherwise(zero)
    seen = rest.join(groups, "digest").select(
        "*", owned.alias("owned"),
        F.min(F.when(owned, F.col("depth"))).over(conv).alias("owned_from"),
        F.sum(worth).over(conv).alias("worth"),
        F.sum(worth).over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("worth_below"),
        # Null where the conversation ends in a tail, which is a leaf of its own.
        F.max(F.when(F.col("last"), owned & F.col("leaf"))).over(conv).alias("ends_in_leaf"),
        F.when(F.lag("depth").over(in_order) == F.col("depth") - 1, F.lag("owner").over(in_order)).when(
            F.col("depth") > 0, F.col("conv_id")).alias("parent"))
    nodes = seen.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.max(F.when(F.col("owned"), F.col("parent"))).alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.when(F.col("owned"), ~F.col("last")).otherwise(
            F.coalesce(F.col("owned_from") == F.col("depth") + 1, F.lit(False))).cast("bigint")).alias("n_children"),
        F.sum((F.coalesce("ends_in_leaf", F.lit(True)) & F.col("owned_from").isNotNull()).cast("bigint")).alias("n_leaves"),
        F.sum(F.when(F.col("owned"), F.col("worth_below")).otherwise(F.col("worth"))).alias("saved_tokens"))
    return nodes.join(_ends(rest.where("last")), "digest", "left").select(
        *tails.columns[:-1], F.coalesce("ends_sha256", none).alias("ends_sha256")).unionByName(tails)
