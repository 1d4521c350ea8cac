"""Fingerprints of texts from their most improbable byte windows.

Each 8-byte window has an entropy (of the collision kind: how often two of its bytes are
equal). The corpus shows how common each entropy is. Among each 8 consecutive windows the
one of the rarest entropy wins, and the winners are the text's features.
The same rule holds for texts of every length. The features' hashes go into Bloom filters, a further one being
chained on when one is full. Two fingerprints are compared filter by filter: the bits they
share beyond chance, out of the most they could share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghours.llm.words import scatter

WINDOW = 8
NEIGHBOURS = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
PAIRS = WINDOW * (WINDOW - 1) // 2
# Windows in which over a third of all pairs of bytes are equal say little about a text.
DULL = PAIRS // 3
# Put around each text, so that its first and last bytes are in as many windows as others.
# UTF-8 has none of these bytes.
MARKS = np.arange(0xF8, 0x100, dtype=np.uint8)


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For each window the number of pairs of equal bytes; the fewer, the more entropy."""
    n = len(data) - WINDOW + 1
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[:-lag] == data[lag:]).view(np.uint8)
        after[:-lag] += same
        before[lag:] += same
    counts = np.bincount(data[:WINDOW], minlength=256)
    steps = before[WINDOW:].astype(np.int32) - after[:n - 1]
    return np.cumsum(np.concatenate([[int((counts * (counts - 1)).sum()) // 2], steps])).astype(np.int32)


def window_features(data: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Hashes of the windows that are selected, in order."""
    if len(data) < WINDOW:
        padded = np.zeros(WINDOW, np.uint8)
        padded[:len(data)] = data
        return _hashed(padded[None, :]) if len(data) else np.zeros(0, np.uint64)
    pairs = equal_pairs(data)
    won = _winners(pairs, rank)
    lively = won[pairs[won] <= DULL]
    if not len(lively):
        lively = won[:1]
    return _hashed(data[lively[:, None] + np.arange(WINDOW)])


def _winners(pairs: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The windows that win among their neighbours."""
    best = rank[pairs].astype(np.int64) << 40 | np.arange(len(pairs))
    have, want = 1, min(NEIGHBOURS, len(best))
    while have < want:
        step = min(have, want - have)
        best, have = np.minimum(best[:-step], best[step:]), have + step
    won = best & (1 << 40) - 1
    return won[np.concatenate([[True], won[1:] != won[:-1]])]


def _hashed(windows: np.ndarray) -> np.ndarray:
    h = np.zeros(len(windows), np.uint64)
    for part in np.ascontiguousarray(windows).view(np.uint64).T:
        h = scatter(h ^ part) * np.uint64(0x9E3779B97F4A7C15)
    return h


def digest(text: str, rank: np.ndarray) -> np.ndarray:
    """The text's filters, one row of bytes each; none for an empty text."""
    parts, data = [], np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if len(data):
        data = np.concatenate([MARKS[1:], data, MARKS[:-1]])
    run = 1 << 22  # longer texts are taken in runs, to bound memory
    for i in range(0, max(len(data), 1), run):
        parts.append(window_features(data[i:i + run], rank))
    features = np.concatenate(parts)
    # A feature that repeats would fill the filter without setting bits.
    _, use = np.unique(features, return_index=True)
    features = features[np.sort(use)]
    filters = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(features)) // FILTER_FEATURES
    for k in range(HASHES):
        filters[row, (features >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return np.packbits(filters, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: the mean, over the filters of the shorter digest, of the best match in the other."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    bits_b = np.bitwise_count(b).sum(axis=1).astype(float)
    total = 0.0
    for x in a:
        shared = np.bitwise_count(x & b).sum(axis=1)
        bits = float(np.bitwise_count(x).sum())
        chance, most = bits * bits_b / FILTER_BITS, np.minimum(bits, bits_b)
        total += float(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return total / len(a)


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """The place of each number of equal pairs, the rarest in all texts of `docs` first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(PAIRS + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                if len(data) >= WINDOW:
                    totals += np.bincount(equal_pairs(data), minlength=PAIRS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(PAIRS + 1)), pa.array(totals)], ["pairs", "n"])

    sums = np.zeros(PAIRS + 1, np.int64)
    for r in docs.select("text").mapInArrow(counted, "pairs bigint, n bigint").groupBy("pairs").agg(F.sum("n").alias("n")).collect():
        sums[r["pairs"]] = r["n"]
    sums[DULL + 1:] += sums.sum()  # dull windows come last
    rank = np.empty(PAIRS + 1, np.int32)
    rank[np.argsort(sums, kind="stable")] = np.arange(PAIRS + 1)
    return rank


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """The rows of `docs` (doc_id, text) dealt into ranges of ids, for reading in order.

    Sorted by part, guest, doc_id and text, the rows of a part are followed by a guest, the
    first row of the next part; the last part's guest is the first row of all. Nulls come first.
    """
    cuts, least, nulls = docs.agg(
        F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 10_000), F.min("doc_id"),
        F.count(F.when(F.col("doc_id").isNull(), 1))).first()
    first = None if nulls else least
    bounds = np.array(sorted({c for c in cuts or [] if ranges > 1 and (nulls or c != least)}), np.int64)

    @F.pandas_udf("int")
    def part(doc_id):
        import pandas as pd

        return pd.Series(np.searchsorted(bounds, doc_id.to_numpy(), side="right"), dtype="int32")

    own = docs.select("doc_id", "text", part(F.coalesce("doc_id", F.lit(int(np.iinfo(np.int64).min)))).alias("own"))
    begins = F.array(*[F.lit(int(b)) for b in bounds]) if len(bounds) else F.array().cast("array<bigint>")
    visits = F.array_compact(F.array(
        F.struct(F.col("own").alias("part"), F.lit(False).alias("guest")),
        F.when((F.col("own") > 0) & (F.get(begins, F.col("own") - 1) == F.col("doc_id")),
               F.struct((F.col("own") - 1).alias("part"), F.lit(True).alias("guest"))),
        F.when(F.col("doc_id").eqNullSafe(F.lit(first)),
               F.struct(F.lit(len(bounds)).alias("part"), F.lit(True).alias("guest")))))
    return own.select("doc_id", "text", F.explode(visits).alias("v")).select("v.part", "v.guest", "doc_id", "text")


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """For every row: doc_id, n_chars, the fingerprint of its text, and how like it the
    fingerprints of an edited text and of the next document are.

    The next document is the one with the next larger id, after the last the first; rows that
    repeat an id follow one another by text. A null text counts as empty.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = entropy_ranks(docs)
    order = ["part", "guest", "doc_id", "text"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # part, doc_id, text and digest of the row that waits for its next
        for batch in rows:
            out = []
            for part, guest, doc_id, text in zip(*(batch.column(c) for c in order), strict=True):
                part, guest, text = part.as_py(), guest.as_py(), text.as_py() or ""
                if guest and last is None:
                    continue  # further rows with the guest's id
                own = digest(text, rank)
                if last is not None:
                    _, before_id, before, before_own = last
                    changed = edited(before, text)
                    changed_own = digest(changed, rank)
                    out.append((before_id, len(before), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                                _text(before_own), _text(changed_own), likeness(before_own, changed_own), likeness(before_own, own)))
                last = None if guest else (part, doc_id.as_py(), text, own)
            columns = zip(*out, strict=True) if out else [[]] * len(layout)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, layout.types, strict=True)], schema=layout)

    layout = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_next(docs.select("doc_id", "text"), ranges).repartition("part").sortWithinPartitions(*order).mapInArrow(
        batches, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def _text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()
