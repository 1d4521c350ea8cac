"""The language of a text by the nearest of several centroids per language.

A text's vector holds its three-byte letter groups, hashed, weighted by TF-IDF and scaled to
length one. The vectors of each learned language are clustered, since texts of one language
differ in kind, and a text gets the language of the centroid with the largest cosine. A text
that lies further from it than nearly all that the centroid was made of is marked as rejected.

Centroids and IDF are learned from a sample of about `sample` texts, shared evenly among the
languages; every text is classified as a whole.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 6_000
SIZE = 4_096
CENTROIDS = 4
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Bytes of ASCII characters other than letters become spaces; other characters keep theirs.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def group_counts(text: str) -> np.ndarray:
    """How often each hashed three-byte group occurs in the lower-cased text."""
    data = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "surrogatepass").translate(LETTERS), np.uint8)
    counts = np.zeros(SIZE, np.float32)
    for i in range(0, len(data) - 2, 1 << 20):  # in runs, to bound memory for very long texts
        part = data[i:i + (1 << 20) + 2].astype(np.uint32)
        code = part[:-2] * np.uint32(0x01000193 * 65_599 & 0xFFFFFFFF) + part[1:-1] * np.uint32(0x9E3779B1) + part[2:] * np.uint32(0x85EBCA77)
        blank = (part[:-2] == 32) & (part[1:-1] == 32)
        counts += np.bincount(code[~blank] >> np.uint32(20), minlength=SIZE)
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of unit vectors by cosine, begun from vectors far apart."""
    centres = _unit(x.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        own = np.argmax(x @ centres.T, axis=1)
        centres = _unit(np.vstack([x[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(len(centres))]))
    return centres


class Centroids:
    def __init__(self, counts: np.ndarray, langs: list[str]):
        have = (counts > 0).sum(axis=0)
        self.idf = np.log((1 + len(counts)) / (1 + have)).astype(np.float32) + np.float32(0.05)
        x, names = self.vectors(counts), np.array(langs, object)
        centres, self.langs, least = [], [], []
        for lang in sorted(set(langs)):
            own = x[names == lang]
            found = _cluster(own, CENTROIDS)
            near = own @ found.T
            for i in range(len(found)):
                members = near[np.argmax(near, axis=1) == i, i]
                centres.append(found[i])
                self.langs.append(lang)
                least.append(np.quantile(members, 0.01) if len(members) else 1.0)
        self.centres = np.array(centres, np.float32).reshape(-1, SIZE)
        self.least = np.array(least)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def classify(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether it is too small, for each text."""
        out = [(UNKNOWN, 0.0, True)] * len(texts)
        spoken = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.langs else []
        for i in range(0, len(spoken), 1024):
            some = spoken[i:i + 1024]
            cosine = self.vectors(np.stack([group_counts(texts[j]) for j in some])) @ self.centres.T
            best = np.argmax(cosine, axis=1)
            for j, b, c in zip(some, best.tolist(), cosine.tolist(), strict=True):
                out[j] = (self.langs[b], min(max(c[b], 0.0), 1.0), c[b] < self.least[b])
        return out


def fit_languages(docs: DataFrame, learn: Column, sample: int = SAMPLE) -> Centroids:
    """Learn from the rows where `learn` is true and neither text nor lang is null."""
    rated = docs.where(learn & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rated.groupBy("lang").count().collect()}  # one row per language
    draw = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_003)) / 1_000_003
    quota = max(20, sample // max(1, len(sizes)))
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, quota / n))]) if sizes else None
    some = rated.where(draw < rates[F.col("lang")]) if sizes else rated

    def counted(batches):
        import pyarrow as pa

        for batch in batches:
            counts = [group_counts(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(counts, pa.binary())],
                                             ["doc_id", "lang", "counts"])

    rows = some.mapInArrow(counted, "doc_id bigint, lang string, counts binary").toArrow().sort_by([("doc_id", "ascending")])
    counts = np.stack([np.frombuffer(c.as_py(), np.float32) for c in rows["counts"]]) if len(rows) else np.zeros((0, SIZE), np.float32)
    return Centroids(counts, rows["lang"].to_pylist())


def identify_languages(docs: DataFrame, held_out: Column, sample: int = SAMPLE) -> DataFrame:
    """For every row: doc_id, held_out, lang_pred, score (the cosine) and rejected.

    Learns from the rows where `held_out` is not true. Texts that are null or have no letter
    are 'und', and so is all if there is nothing to learn from.
    """
    aside = F.coalesce(held_out, F.lit(False))
    model = fit_languages(docs, ~aside, sample)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def classify(text):
        import pandas as pd

        return pd.DataFrame(model.classify(text.tolist()), columns=["lang_pred", "score", "rejected"])

    return docs.select("doc_id", aside.alias("held_out"), classify("text").alias("found")).select("doc_id", "held_out", "found.*")
