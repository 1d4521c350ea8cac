"""Asking the whole corpus about what a part of it contains.

Documents are dealt into chunks of about equal size. Each chunk asks one packed question
per bucket, each bucket answers all chunks, and each chunk gets the answers back beside its
documents. So what is common to the corpus is worked out once per bucket, nothing has to
fit on one machine, and a chunk sends each thing it contains once, however often it has it.
A chunk asks only the buckets that it has something for, so messages never outnumber the
things they carry, however many chunks and buckets there are. Documents travel packed, all that
a task has for a chunk in one piece, which takes about two thirds of the space of single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8_000_000
# A task packs its documents for all chunks whenever it has read about this much.
PACK_BYTES = 64_000_000


def chunk_count(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Number of chunks of about `chunk_bytes` bytes of text."""
    return max(1, ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / chunk_bytes))


def ask_corpus(docs: DataFrame, chunks: int, message: str,
               ask: Callable[[pa.Table], pa.Table], answer: Callable[[pa.Table], pa.Table],
               finish: Callable[[pa.Table, pa.Table], pa.Table], result: str, totals: Column | None = None) -> DataFrame:
    """Questions and answers have the columns chunk int, bucket int, and those of `message`.

    ask: a chunk's documents to its questions; answer: a bucket's questions to its answers;
    finish: a chunk's documents and answers to rows of `result`. A chunk's documents may come
    in another order the second time. `totals`, an aggregate over all answers, comes with each
    answer as one more column.
    """
    where: Column = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")
    dealt = docs.withColumn("chunk", where).mapInArrow(_pack, "chunk int, size bigint, rows binary")
    schema = f"chunk int, bucket int, {message}"
    questions = dealt.groupBy("chunk").applyInArrow(lambda packed: ask(_unpack(packed)), schema)
    answers = questions.groupBy("bucket").applyInArrow(answer, schema)
    if totals is not None:
        answers = answers.withColumn("totals", answers.agg(totals).scalar())
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda packed, answered: finish(_unpack(packed), answered), result)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows to packed pieces, each with the rows of one chunk."""
    read, size = [], 0
    for batch in batches:
        read.append(batch)
        size += batch.nbytes
        if size >= PACK_BYTES:
            yield _pieces(pa.Table.from_batches(read))
            read, size = [], 0
    if read:
        yield _pieces(pa.Table.from_batches(read))


def _pieces(table: pa.Table) -> pa.RecordBatch:
    table = table.sort_by("chunk")
    chunk, begins = np.unique(table["chunk"].to_numpy(), return_index=True)
    sizes, packed = [], []
    for begin, end in pairwise([*begins.tolist(), len(table)]):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema) as stream:
            stream.write_table(table.slice(begin, end - begin))
        rows = out.getvalue()
        sizes.append(rows.size)
        packed.append(pa.Codec("zstd", compression_level=3).compress(rows, asbytes=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(chunk, pa.int32()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], names=["chunk", "size", "rows"])


def _unpack(packed: pa.Table) -> pa.Table:
    pieces = zip(packed["rows"], packed["size"].to_pylist(), strict=True)
    return pa.concat_tables([pa.ipc.open_stream(pa.decompress(rows.as_buffer(), size, "zstd")).read_all() for rows, size in pieces])


def bucket_runs(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, begin, end) for each stretch of the sorted 64-bit `keys` that one bucket gets.
    Buckets are equal ranges of numbers; those without keys are left out."""
    bucket = (keys >> np.uint64(33)) * np.uint64(buckets) >> np.uint64(31)
    edges = np.flatnonzero(np.diff(bucket)) + 1
    begins = [0, *edges.tolist()] if len(keys) else []
    return zip(bucket[begins].tolist(), begins, [*begins[1:], len(keys)], strict=True) if begins else iter(())
