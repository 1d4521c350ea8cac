"""Fingerprints of short and long texts, before and after edits."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loghours.llm import digest

RANK = np.arange(digest.PAIRS + 1)


def text(rng: random.Random, size: int) -> str:
    """Made-up words of random letters."""
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=size))


@pytest.mark.parametrize("size", [20, 40, 60, 100, 150, 180, 300, 1000])
def test_edited_texts_stay_alike_at_any_length(size):
    rng = random.Random(size)
    half, one, other = [], [], []
    for _ in range(50):
        a, b, at = text(rng, size), text(rng, size), rng.randrange(size)
        own = digest.digest(a, RANK)
        half.append(digest.likeness(own, digest.digest(digest.edited(a, b), RANK)))
        one.append(digest.likeness(own, digest.digest(a[:at] + "#" + a[at + 1:], RANK)))
        other.append(digest.likeness(own, digest.digest(b, RANK)))
    assert min(half) > 0.1 and 0.3 < np.mean(half) < 0.7
    assert min(one) > 0.3 and np.mean(one) > 0.6
    assert np.mean(other) < 0.1


@pytest.mark.parametrize("size", [100, 150, 200, 280, 330, 600, 1000])
def test_half_of_a_text_is_like_the_whole_at_any_length(size):
    rng = random.Random(size)
    texts = [text(rng, size) for _ in range(50)]
    assert np.mean([digest.likeness(digest.digest(t, RANK), digest.digest(t[:size // 2], RANK)) for t in texts]) > 0.8


def test_empty_tiny_and_dull_texts():
    assert len(digest.digest("", RANK)) == 0
    for some in ["a", "é", "a" * 50, "a" * 5000]:
        own = digest.digest(some, RANK)
        assert len(own) == 1 and digest.likeness(own, own) == 1
