"""Packing documents into as few fixed-length token sequences as possible.

Only lengths matter for what fits together, and there are at most as many lengths as a
sequence has tokens. So the plan is made from the counts per length: starting with the
longest, a gap is closed by one, two or three pieces whose lengths sum to it exactly, as
often as the counts allow; where no such sum exists, the longest piece that fits goes in
and the rest of the gap is looked at again. Pieces then take their seats by their number
within their length, so the plan's size does not grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loghours.llm.tokens import token_ids, vocabulary_path
from loghours.plans.store import store

CAPACITY = 2048
SEPARATOR = (0).to_bytes(4, "little")


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first that may be shorter."""
    first = length % capacity or capacity
    return [(0, first), *[(at, capacity) for at in range(first, length, capacity)]]


def _exact(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to the gap, longest first, or nothing."""
    if left[gap]:
        return (gap,)
    some = left[:gap] > 0
    lengths = np.flatnonzero(some)

    def pair(total: int, most: int) -> tuple[int, ...]:
        a = lengths[(lengths * 2 >= total) & (lengths < total) & (lengths <= most)]
        a = a[some[total - a] & ((a * 2 != total) | (left[a] > 1))]
        return (int(a[-1]), total - int(a[-1])) if len(a) else ()

    if two := pair(gap, gap):
        return two
    for a in lengths[lengths * 3 >= gap][::-1].tolist():
        if (rest := gap - a) > 1 and (two := pair(rest, a)) and all(left[x] >= n for x, n in Counter((a, *two)).items()):
            return (a, *two)
    return ()


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, how many sequences are made of them), using up all counts."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            made, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                more = _exact(left, gap)
                if not more:
                    fits = np.flatnonzero(left[:gap + 1])
                    if not len(fits):
                        break
                    more = (int(fits[-1]),)
                for length in more:
                    left[length] -= 1
                made += more
                gap -= sum(more)
            uses = Counter(made)
            times = min(int(left[length]) // n for length, n in uses.items())
            for length, n in uses.items():
                left[length] -= n * times
            plan.append((tuple(made), times + 1))
    return plan


class Seats:
    """For each length, runs of piece numbers with their first sequence and their offset."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]], capacity: int = CAPACITY):
        runs: dict[int, list[tuple[int, int, int]]] = {}
        taken, sequence = [0] * (capacity + 1), 0
        for lengths, times in plan:
            offset = 0
            for length in lengths:
                runs.setdefault(length, []).append((taken[length], sequence, offset))
                taken[length] += times
                offset += length
            sequence += times
        self.runs = {length: np.array(r, np.int64).T for length, r in runs.items()}

    def take(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            own = lengths == length
            firsts, starts, places = self.runs[length]
            run = np.searchsorted(firsts, numbers[own], side="right") - 1
            sequences[own] = starts[run] + numbers[own] - firsts[run]
            offsets[own] = places[run]
        return sequences, offsets


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every document's pieces, each with the task that made it and its number among that
    task's pieces of the same length."""
    path = path or vocabulary_path()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, numbers = token_ids(path), TaskContext.get().partitionId(), Counter()
        for batch in rows:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = tokens.encode(text.as_py() or "") + SEPARATOR
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + length)]
                    out.append((doc_id, piece, start, length, zlib.crc32(own), task, numbers[length],
                                own if with_ids else None))
                    numbers[length] += 1
            columns = zip(*out, strict=True) if out else [[]] * len(layout)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, layout.types, strict=True)], schema=layout)

    layout = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("number", pa.int64()), ("ids", pa.binary())])
    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, number bigint, ids binary")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset, and the token ids if asked for.

    A null text counts as empty and is packed as its end mark alone. Rows that repeat a
    document are packed as often as they occur.
    """
    pieces = store(docs.sparkSession, token_pieces(docs, capacity, path, with_ids), "token_pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    firsts = per_task.select("length", "task", before.alias("first"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    seats = Seats(plan_sequences(counts, capacity), capacity)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def seat(length, number):
        import pandas as pd

        return pd.DataFrame(dict(zip(("sequence_id", "offset"), seats.take(length.to_numpy(), number.to_numpy()), strict=True)))

    placed = pieces.join(firsts, ["length", "task"]).withColumn("seat", seat("length", F.col("first") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "seat.sequence_id", "seat.offset",
                         *["ids"] * with_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and its token ids (little-endian, 32 bits), from a packing that holds ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, X'', (all, p) -> concat(all, p.ids))").alias("ids"))
