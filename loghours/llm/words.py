"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# An odd base has an inverse modulo 2**64, which makes a word's hash independent of its place.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Texts are hashed in runs of about this many bytes, to bound the arrays.
RUN = 1 << 20


def scatter(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """`buffer` holds all texts; word i of all is buffer[start[i]:end[i]], of text doc[i]."""

    def __init__(self, texts: list[bytes]):
        self.buffer = b"\n" + b"\n".join(texts) + b"\n"
        data = np.frombuffer(self.buffer, np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[data].view(np.int8))) + 1
        self.start, self.end = edges[0::2], edges[1::2]
        begins = np.cumsum([1, *[len(t) + 1 for t in texts]])
        self.doc = np.searchsorted(begins, self.start, side="right") - 1
        #: The first word of each text, and one past the last word of all.
        self.first = np.searchsorted(self.start, begins)
        self.hash = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(self.start):
            to = max(at + 1, int(np.searchsorted(self.end, self.start[at] + RUN, side="right")))
            low, high = int(self.start[at]), int(self.end[to - 1])
            powers = self._powers(BASE, high - low)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
            back = self._powers(INVERSE, high - low)
            own = self.start[at:to] - low
            self.hash[at:to] = scatter((sums[self.end[at:to] - low] - sums[own]) * back[own])
            at = to

    _kept: dict[int, np.ndarray] = {}

    @classmethod
    def _powers(cls, base: int, n: int) -> np.ndarray:
        known = cls._kept.get(base)
        if known is None or len(known) < n:
            steps = np.full(max(n, RUN), base, np.uint64)
            steps[0] = 1
            known = np.cumprod(steps)
            if n <= RUN:
                cls._kept[base] = known
        return known[:n]
