"""Judging texts by an ordinal regression on graded ratings.

Grades: 0 toxic, 1 of low quality, 2 good. One weight per hashed text feature is shared by
all grades; ordered thresholds on the weighted sum separate them (cumulative link). This
gives each text an expected grade and the probability of the top grade, which selects.

The weights are learned on at most `sample` rated documents, those with the least hash of
their id; every text is then judged as a whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000
FEATURES = 1 << 18
# Runs of letters, and runs of marks.
PIECE = re.compile(r"[^\W\d_]+|[^\w\s]+")


def features(text: str | None) -> set[str]:
    """The distinct letter and mark runs in lower case, the share of those that repeat the one
    before, and the share of marks other than a full stop or comma."""
    pieces = PIECE.findall((text or "").lower())
    found = set(pieces)
    if pieces:
        repeats = sum(map(str.__eq__, pieces, pieces[1:]))
        marks = sum(not p[0].isalpha() and (len(p) > 1 or p not in ".,") for p in pieces)
        found.add(f"0repeats {10 * repeats // len(pieces)}")
        found.add(f"0marks {min(20 * marks // len(pieces), 5)}")
    return found


def _places(text: str | None) -> list[int]:
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in features(text)]


class OrdinalModel:
    """Weights and ordered thresholds of a cumulative-link model with logistic errors."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, places: list[np.ndarray], grades: np.ndarray, levels: int = 3, rounds: int = 100,
            rate: float = 0.1, decay: float = 3e-4) -> OrdinalModel:
        """Maximum likelihood with a small penalty on weights, by Adam on all rows at once.

        Every feature gets a weight, also one that few texts have: in a small table these carry
        most of what tells the grades apart. The penalty, larger when there are fewer texts,
        keeps them from being learned by heart.
        """
        share = np.cumsum(np.bincount(grades, minlength=levels) + 1)[:-1] / (len(grades) + levels)
        thresholds = np.log(share / (1 - share))
        if not len(grades):
            return cls(np.zeros(FEATURES), np.linspace(-2, -1, levels - 1))
        row = np.repeat(np.arange(len(places)), [len(p) for p in places])
        at = np.concatenate(places) if len(row) else np.zeros(0, int)
        decay += 0.1 / len(grades)
        used, at = np.unique(at, return_inverse=True)

        # The first threshold and the logarithms of the gaps after it keep the order.
        free = np.concatenate([np.zeros(len(used)), thresholds[:1], np.log(np.diff(thresholds))])
        mean, square = np.zeros_like(free), np.zeros_like(free)
        n = len(used)
        for step in range(1, rounds + 1):
            gaps = np.exp(free[n + 1:])
            thresholds = np.cumsum([free[n], *gaps])
            score = np.bincount(row, free[at], len(places))
            bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
            above, below = _logistic(bounds[grades + 1] - score), _logistic(bounds[grades] - score)
            slope_above, slope_below = above * (1 - above), below * (1 - below)
            chance = np.maximum(above - below, 1e-12)
            by_score = (slope_above - slope_below) / chance / len(places)
            by_bound = (np.bincount(grades, slope_below / chance, levels)[1:]
                        - np.bincount(grades, slope_above / chance, levels)[:-1]) / len(places)
            later = np.cumsum(by_bound[::-1])[::-1]
            slope = np.concatenate([np.bincount(at, by_score[row], n) + decay * free[:n], later[:1], later[1:] * gaps])
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            free = free - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = np.zeros(FEATURES)
        weights[used] = free[:n]
        return cls(weights, np.cumsum([free[n], *np.exp(free[n + 1:])]))

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probabilities of grade 1 or more, 2 or more, ..., one row per score."""
        return 1 - _logistic(self.thresholds[None, :] - score[:, None])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Learn from `labels` (doc_id, quality 0/1, toxic 0/1); rows with a null there are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = labels.where("doc_id is not null and quality is not null and toxic is not null").select(
        "doc_id", grade.alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            places = [np.array(_places(t.as_py()), np.int32).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(places, pa.binary())], ["grade", "places"])

    # At most `sample` narrow rows are sent to the executors.
    known = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select("grade", "text")
    rows = known.mapInArrow(batches, "grade int, places binary").toArrow()
    places = [np.frombuffer(p.as_py(), np.int32) for p in rows["places"]]
    order = sorted(range(len(places)), key=lambda i: (rows["grade"][i].as_py(), places[i].tobytes()))
    return OrdinalModel.fit([np.sort(places[i]) for i in order], rows["grade"].to_numpy()[order].astype(int))


def judge(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` with `quality_row`: expected_grade, good (the probability of the top
    grade) and kept, whether that is at least `least`. A null text is judged as an empty one."""
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    @F.pandas_udf("expected_grade double, good double, kept boolean")
    def row(text):
        import pandas as pd

        score = np.array([weights[_places(t)].sum() for t in text], float)
        tail = OrdinalModel(weights, thresholds).at_least(score)
        return pd.DataFrame({"expected_grade": tail.sum(axis=1), "good": tail[:, -1], "kept": tail[:, -1] >= least})

    return docs.withColumn("quality_row", row("text"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are probably good, with the columns of `docs`."""
    whole = docs.select("text", F.struct(*docs.columns).alias("whole_row"))
    return judge(whole, fit_quality(docs, labels)).where("quality_row.kept").select("whole_row.*")
