"""Language-model scores against the same model in plain Python, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loghours.llm import scoring


def read(text: str | None) -> list[bytes]:
    return [b"<end>", *(text or "").encode().lower().split(), b"<end>"]


def plain_scores(texts: list[str | None], learned: list[str | None]) -> list[tuple[int, int, float, float]]:
    """(tokens, known tokens, score of single tokens, score) of each text."""
    def grams(text: str | None, n: int) -> list[tuple]:
        tokens = read(text)
        return [tuple(tokens[i - n + 1:i + 1]) for i in range(max(1, n - 1), len(tokens))]

    one, two, three = (Counter(g for t in learned for g in grams(t, n)) for n in (1, 2, 3))
    fail2, fail3 = (min(max(sum(c == 1 for c in n.values()) / n.total(), 0.01), 0.99) for n in (two, three))

    def single(token: bytes) -> float:
        return (one[(token,)] + 0.5) / (one.total() + 0.5 * (len(one) + 1))

    def chance(before: tuple, token: bytes) -> float:
        p = single(token)
        if one[before[-1:]]:
            p = (1 - fail2) * two[(before[-1], token)] / one[before[-1:]] + fail2 * p
        if len(before) == 2 and two[before]:
            p = (1 - fail3) * three[(*before, token)] / two[before] + fail3 * p
        return p

    out = []
    for text in texts:
        tokens = read(text)
        own = tokens[1:]
        out.append((len(own), sum(one[(t,)] > 0 for t in own), sum(math.log10(single(t)) for t in own),
                    sum(math.log10(chance(tuple(tokens[max(0, i - 2):i]), tokens[i])) for i in range(1, len(tokens)))))
    return out


@pytest.mark.parametrize("chunks", [1, 3])
def test_scores_use_the_two_tokens_before(spark, chunks):
    rng = random.Random(8)
    # Made-up texts: null, empty, with other kinds of spaces, repeated, very long, without an id.
    texts = [None, "", "One", " \t", "new words only", "\x1cnot\x85space one\x0bÉ é"] + [
        " ".join(rng.choices("a b c D e".split(), k=rng.randint(1, 12))) for _ in range(60)] + ["a b c " * 3000]
    rows = [*enumerate(texts), (7, texts[7]), (None, "a a b")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, score string")
    got = scoring.score_texts(docs, F.col("doc_id") % 5 == 2, chunks).collect()
    want = plain_scores([t for _, t in rows], [t for i, t in rows if i is None or i % 5 != 2])
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 5), round(r.score, 5)) for r in got) == sorted(
        (str(i), n, known, round(base, 5), round(score, 5)) for (i, _), (n, known, base, score) in zip(rows, want, strict=True))
