"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints within `radius` bits agree in at least two of radius + 2 parts, so two equal
parts bring every pair that can link into one bucket. There, tiles of fingerprints sorted by
their number of set bits are compared exactly, by exclusive-or and bit counts; pairs of
tiles whose numbers of set bits lie further apart than the radius are skipped. A crowded
bucket is dealt out as pairs of slices, so no task compares more than two slices. Links
leave a task as stars, at most one per fingerprint, never as all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghours.llm.corpus import numbered
from loghours.operators.graph import connected_components
from loghours.plans.store import store

SHINGLE_WORDS = 4
RADIUS = 4
SLICE = 16_384
TILE = 1_024


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash over XXH64 (seed 42) of all word shingles, A-Z in lower case, as signed 64 bits.

    A text shorter than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(width, len(words)))), strict=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """`docs` (any columns and `text`) with `fp` in place of the text."""
    others = docs.drop("text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            at = batch.schema.get_field_index("text")
            fps = pa.array([fingerprint(t.as_py(), width) for t in batch.column(at)], pa.int64())
            yield batch.drop_columns(["text"]).append_column("fp", fps)

    schema = others.withColumn("fp", F.lit(0).cast("bigint")).schema
    return docs.select(*others.columns, "text").mapInArrow(batches, schema)


def _root(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i]; every entry of `parent` is its set's smallest member."""
    while len(a):
        x, y = parent[a], parent[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def linked(fps: np.ndarray, home: np.ndarray, radius: int = RADIUS, tile: int = TILE) -> np.ndarray:
    """For each fingerprint the index of a member of its set. Compared are pairs of home
    members with all others (`home` marks one slice, or all when a slice meets itself)."""
    ones = np.bitwise_count(fps)
    order = np.argsort(ones, kind="stable")
    fps, ones, home = fps[order], ones[order].astype(int), home[order]
    parent = np.arange(len(fps))
    across = not home.all()
    for i in range(0, len(fps), tile):
        for j in range(i, len(fps), tile):
            if ones[j] - ones[min(i + tile, len(fps)) - 1] > radius:
                break
            close = np.bitwise_count(fps[i:i + tile, None] ^ fps[None, j:j + tile]) <= radius
            if across:
                close &= home[i:i + tile, None] != home[None, j:j + tile]
            a, b = np.nonzero(close)
            parent = _root(parent, (a + i)[a + i < b + j], (b + j)[a + i < b + j])
    out = np.empty_like(parent)
    out[order] = order[parent]
    return out


def fingerprint_links(fps: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (src, dst) that connect the distinct fingerprints `fp` exactly as all pairs
    within `radius` bits do."""
    # Of radius + 2 parts of a fingerprint, at least two are equal in both of a pair.
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    both = [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(masks, 2)]
    parts = F.array(*[F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(mask)).alias("value"))
                      for k, mask in enumerate(both)])
    members = fps.select("fp", F.explode(parts).alias("p")).select("fp", "p.part", "p.value")
    slices = F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")
    crowded = members.groupBy("part", "value").agg(slices).where("slices > 1")
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    dealt = (
        members.join(crowded, ["part", "value"], "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .select("part", "value", "fp", own.alias("own"), F.explode(F.expr("sequence(0, slices - 1)")).alias("other"))
        .select("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "fp", (F.col("own") <= F.col("other")).alias("home"))
    )
    bucket = ["part", "value", "low", "high"]

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads one bucket after the other; the last of a batch may go on in the next."""
        rest: dict[str, np.ndarray] = {}
        for batch in chain(rows, [None]):
            cols = rest if batch is None else {c: np.concatenate([*([rest[c]] if rest else []), batch.column(c).to_numpy(zero_copy_only=False)])
                                               for c in [*bucket, "fp", "home"]}
            if not cols or not len(cols["fp"]):
                continue
            change = np.zeros(len(cols["fp"]), bool)
            for c in bucket:
                change[1:] |= cols[c][1:] != cols[c][:-1]
            starts = [0, *np.flatnonzero(change).tolist()]
            if batch is None:
                starts.append(len(change))
            src, dst = [], []
            for a, b in zip(starts, starts[1:], strict=False):
                if b - a > 1:
                    fp = cols["fp"][a:b]
                    root = linked(fp.view(np.uint64), cols["home"][a:b], radius)
                    moved = root != np.arange(b - a)
                    src.append(fp[moved])
                    dst.append(fp[root[moved]])
            rest = {c: v[starts[-1]:] for c, v in cols.items()}
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    return dealt.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(compare, "src bigint, dst bigint")


def near_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """`docs` without the text, with `fingerprint` (16 hex digits) and `component_id`, the
    smallest doc_id that chains of links reach (null only when all of them are null).

    Null texts count as empty. Rows that repeat a text or an id each keep their own row.
    """
    rows = store(docs.sparkSession, fingerprints(docs, width), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("low"))
    roots = connected_components(distinct.select(F.col("fp").alias("node")),
                                 fingerprint_links(distinct.select("fp"), radius))
    named = distinct.join(roots, distinct["fp"] == roots["node"]).select("fp", "low", "root")
    named = store(docs.sparkSession, named, "fingerprint_roots")
    # Stored, so that the join can split a group that very many fingerprints belong to.
    smallest = store(docs.sparkSession, named.groupBy("root").agg(F.min("low").alias("component_id")), "fingerprint_groups")
    of_fp = named.join(smallest, "root").select("fp", "root", "component_id")
    return rows.join(of_fp, "fp").withColumn("fingerprint", F.lpad(F.lower(F.hex("fp")), 16, "0")).drop("fp")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest doc_id (null last, ties
    by position), with the columns of `docs`."""
    rows = numbered(docs)
    number = rows.columns[-1]
    groups = near_groups(rows.select("doc_id", F.col(number).alias("row_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row_id")).alias("first")
    kept = groups.groupBy("root").agg(first).select(F.col("first.row_id").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)
