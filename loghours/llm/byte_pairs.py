"""Byte-level BPE: token ids of whole texts, and texts from token ids.

Merging is a fold over the distinct words of a batch of texts, all words at a time. A word
starts as the ids of its bytes. Each step looks every adjacent pair up in a table of ranks
and joins the one with the lowest rank in each word, until no pair has a rank. A process
remembers the words it has merged. Decoding puts the bytes of the tokens in a row.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghours.llm.tokens import SPLIT, entangled

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNRANKED = 2**31 - 1
# Words of more bytes are cut where no token can span the cut.
LONG = 48
# About so many stretches of text are remembered by a process, each of at most LONG characters.
REMEMBERED = 600_000
# Words are merged together in groups of about this many bytes.
GROUP_BYTES = 1 << 20


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """The bytes that an array of token ids stands for, null if an id is unknown. Null ids stand
    for nothing."""
    ranks = read_ranks(path or vocabulary_path())
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    known = F.coalesce(F.array_min(ids) >= 0, F.lit(True)) & F.coalesce(F.array_max(ids) < len(pieces), F.lit(True))
    return F.when(known, F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")))


def stretches(text: str) -> list[str]:
    """The text cut before its white space, or into words where these depend on more of it.
    Both ways, the pieces' words side by side are those of the text."""
    if entangled(text):
        return SPLIT.findall(text)
    out = []
    for line in text.split("\n"):
        first, *rest = line.split(" ")
        out += [first, *[" " + word for word in rest], "\n"]
    return out[:-1]


class Merges:
    """The ids of words under a table of ranks, in which every single byte must have one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}

    @cached_property
    def inner(self) -> set[bytes]:
        """Pairs of bytes that stand side by side in some token."""
        return {token[i:i + 2] for token in self.ranks for i in range(len(token) - 1)}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ids that join to a token, as sorted numbers, and the token's rank."""
        found = sorted((self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                       for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks)
        return np.array([k for k, _ in found], np.int64), np.array([r for _, r in found], np.int64)

    @cached_property
    def bytes(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; those with an id below 0 have none."""
        keys, ranks = self.pairs
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (left >= 0) & (right >= 0), ranks[at], UNRANKED)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers."""
        out = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        at = 0
        while at < len(order):
            # Words of similar length side by side, one in each row.
            width = max(8, 2 * len(words[order[at]]))
            end = at
            while end < len(order) and len(words[order[end]]) <= width and (end == at or (end - at) * width < GROUP_BYTES):
                end += 1
            rows = np.array(order[at:end])
            length = np.array([len(words[i]) for i in rows.tolist()])
            inside = np.arange(length.max() + 1) < length[:, None]
            ids = np.full(inside.shape, -1, np.int64)
            ids[inside] = self.bytes[np.frombuffer(b"".join([words[i] for i in rows.tolist()]), np.uint8)]
            rank = self._rank(ids[:, :-1], ids[:, 1:])
            while len(rows):
                best = np.argmin(rank, axis=1)
                line = np.arange(len(rows))
                least = rank[line, best]
                done = least == UNRANKED
                for i, own in zip(rows[done].tolist(), ids[done], strict=True):
                    out[i] = own[own >= 0].astype(np.uint32).tobytes()
                rows, ids, rank, best, least = rows[~done], ids[~done], rank[~done], best[~done], least[~done]
                if not len(rows) or ids.shape[1] < 3:
                    for i, own in zip(rows.tolist(), least.tolist(), strict=True):
                        out[i] = own.to_bytes(4, "little")
                    break
                line = np.arange(len(rows))
                ids[line, best] = least
                # What follows the joined pair moves one place to the left.
                later = np.arange(ids.shape[1] - 1) > best[:, None]
                ids = np.where(later, ids[:, 1:], ids[:, :-1])
                rank = np.where(later[:, :-1], rank[:, 1:], rank[:, :-1])
                for place in (best - 1, best):
                    own = (place >= 0) & (place < rank.shape[1])
                    rank[line[own], place[own]] = self._rank(ids[line[own], place[own]], ids[line[own], place[own] + 1])
            at = end
        return out

    def _cut(self, word: str) -> list[bytes]:
        """The word in parts whose tokens, side by side, are those of the word."""
        data = word.encode("utf-8", "surrogatepass")
        if len(data) <= LONG:
            return [data]
        ends = [i for i in range(1, len(data)) if data[i - 1:i + 1] not in self.inner]
        return [data[i:j] for i, j in zip([0, *ends], [*ends, len(data)], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        full = len(self.known) > REMEMBERED
        cut = list(map(stretches, texts))
        new = {s: [part for word in SPLIT.findall(s) for part in self._cut(word)]
               for s in set(chain.from_iterable(cut)).difference(self.known)}
        words = list(set(chain.from_iterable(new.values())))
        merged = dict(zip(words, self.merge(words), strict=True))
        own = {s: b"".join(map(merged.__getitem__, parts)) for s, parts in new.items()}
        self.known |= own
        out = [b"".join(map(self.known.__getitem__, c)) for c in cut]
        for s in own:
            if full or len(s) > LONG:
                del self.known[s]
        return out


@cache
def merges(path: str) -> Merges:
    return Merges(read_ranks(path))


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ids, the token ids of the whole text, for every row. A null text is empty and
    has no ids; special tokens in a text are ordinary text. Nothing is shuffled.

    The time for a word grows with the square of its length, if its bytes all occur side by
    side in tokens: tens of thousands of equal marks take seconds.
    """
    path = path or vocabulary_path()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                ids = merges(path).encode([t or "" for t in part.column("text").to_pylist()])
                offsets = np.cumsum([0, *[len(x) // 4 for x in ids]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id bigint, ids array<int>")
