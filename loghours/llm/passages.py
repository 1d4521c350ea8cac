"""Removing word passages that a document with a smaller id has as well.

Every window of 13 words has a minimiser, the least hash among its three-word groups.
Consecutive windows mostly share it, so they travel as one packed string to the bucket of
their minimiser, where all windows with the same words meet. There the windows are sorted,
and each learns the smallest id of a document it occurs in.

Word groups that many documents have are not used as minimisers; a window made of nothing
else goes by the hash of all its words. So a passage that a third of the documents quote
spreads over many buckets, and each chunk of documents sends it once.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghours.llm.exchange import ask_corpus, bucket_runs, chunk_count
from loghours.llm.words import Words, scatter

WINDOW = 13
GROUP = 3
# Word groups in at least this share of some documents are no minimisers. They are looked
# up in about this many documents; which ones they are changes the way windows travel, not
# the result.
COMMON_SHARE = 0.01
LOOKED_AT = 2_000
# A chunk's strings hold its text about three times, so chunks are smaller than elsewhere.
CHUNK_BYTES = 3_000_000
NONE = np.uint64(2**64 - 1)
NO_ID = np.iinfo(np.int64).min


def _groups(h: np.ndarray) -> np.ndarray:
    a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    return scatter(h[:-2] + a * h[1:-1] + b * h[2:])


def _rolled(h: np.ndarray, width: int, factor: int) -> np.ndarray:
    """A hash of each `width` consecutive numbers."""
    n = max(0, len(h) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(factor) + h[k:k + n]
    return scatter(out)


class Strings:
    """A chunk's windows, packed into strings of consecutive ones that share a minimiser."""

    def __init__(self, table: pa.Table, common: np.ndarray, width: int):
        ids = [NO_ID if i is None else i for i in table["doc_id"].to_pylist()]
        texts = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in table["text"]]
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in self.order], np.int64)
        self.texts = [texts[i] for i in self.order]
        self.words = words = Words(self.texts)
        n = max(0, len(words.hash) - width + 1)
        self.window = np.flatnonzero(words.doc[:n] == words.doc[width - 1:]) if n else np.zeros(0, np.int64)
        groups = _groups(words.hash) if n else np.zeros(0, np.uint64)
        groups[np.isin(groups, common)] = NONE
        least, have = groups, 1  # of the groups that begin in the next `have` places
        while have < width - GROUP + 1:
            step = min(have, width - GROUP + 1 - have)
            least, have = np.minimum(least[:-step], least[step:]), have + step
        key = least[self.window]
        bare = key == NONE
        if bare.any():
            key[bare] = _rolled(words.hash, width, 0xD6E8FEB86659FD93)[self.window[bare]]
        key = scatter(key)  # minimisers are small numbers; buckets are equal ranges
        doc = words.doc[self.window]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
        self.run = np.flatnonzero(new)
        self.length = np.diff([*self.run, len(key)])
        head = self.window[self.run]
        tail = head + self.length + width - 2
        packed = [words.buffer[a:b] for a, b in zip(words.start[head].tolist(), words.end[tail].tolist(), strict=True)]
        coded = pa.array(packed, pa.large_binary()).dictionary_encode()
        #: The distinct strings in order of first use, so of the smallest id in the chunk.
        self.distinct, self.string = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        _, use = np.unique(self.string, return_index=True)
        self.key, self.count = key[self.run][use], self.length[use]
        self.first = self.ids[doc[self.run]][use]
        self.by_key = np.argsort(self.key, kind="stable")


def common_groups(docs: DataFrame) -> np.ndarray:
    """Hashes of the three-word groups that at least 1% of about 2,000 documents have."""
    every = max(1, docs.count() // LOOKED_AT)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")

    def hashes(batches):
        for batch in batches:
            for text in batch.column("text"):
                h = Words([(text.as_py() or "").encode("utf-8", "surrogatepass")]).hash
                if len(h) >= GROUP:
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(_groups(h)).view(np.int64))], ["h"])

    share = max(3, int(COMMON_SHARE * min(LOOKED_AT, docs.count())))
    common = some.mapInArrow(hashes, "h bigint").groupBy("h").count().where(F.col("count") >= share)
    return np.array([r["h"] for r in common.select("h").collect()], np.int64).view(np.uint64)


def _first_ids(words: np.ndarray, string: np.ndarray, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The string of each window, and the smallest id of all windows with the same words."""
    n = max(0, len(words) - width + 1)
    window = np.flatnonzero(string[:n] == string[width - 1:]) if n else np.zeros(0, np.int64)
    factor = 0xD6E8FEB86659FD93
    while True:
        key = _rolled(words.astype(np.uint64), width, factor)[window]
        order = np.argsort(key)
        key, at = key[order], window[order]
        same = np.flatnonzero(key[1:] == key[:-1])
        if all((words[at[same] + k] == words[at[same + 1] + k]).all() for k in range(width)):
            break
        factor += 2  # different windows shared a hash
    new = np.ones(len(key), bool)
    new[same + 1] = False
    starts = np.flatnonzero(new)
    first = np.empty(len(key), np.int64)
    if len(key):
        least = np.minimum.reduceat(ids[string[at]], starts)
        first[order] = np.repeat(least, np.diff([*starts, len(key)]))
    return string[window], first


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW, chunks: int | None = None,
                             common: np.ndarray | None = None, with_text: bool = True) -> DataFrame:
    """For every row: doc_id, n_words, n_removed, kept_sha256 and kept_text (null if not asked
    for), the words outside all windows that also occur in a document with a smaller id, one
    space between them.

    Windows are judged on the texts as they come in. A null text has no words; a null id is
    smaller than all others; rows that repeat an id do not count against each other.
    """
    chunks = chunks or chunk_count(docs, CHUNK_BYTES)
    common = common_groups(docs) if common is None else common

    def ask(table: pa.Table) -> pa.Table:
        s = Strings(table, common, width)
        chunk, rows = table["chunk"][0].as_py(), []
        for b, i, j in bucket_runs(s.key[s.by_key], chunks):
            own = s.by_key[i:j]
            body = b" ".join([s.distinct[k] for k in own.tolist()])
            rows.append((chunk, b, pa.compress(body, "zstd", asbytes=True), len(body),
                         s.count[own].astype(np.int32).tobytes(), s.first[own].tobytes()))
        return _message(rows)

    def answer(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(c.as_py(), np.int32) for c in table["windows"]]
        ids = np.concatenate([np.frombuffer(i.as_py(), np.int64) for i in table["ids"]])
        words = pa.chunked_array([
            pa.array(pa.decompress(t.as_py(), n.as_py(), "zstd", asbytes=True).split(), pa.large_binary())
            for t, n in zip(table["text"], table["size"], strict=True)])
        names = words.combine_chunks().dictionary_encode().indices.to_numpy()
        windows = np.concatenate(counts)
        string = np.repeat(np.arange(len(ids)), windows + width - 1)
        of, first = _first_ids(names, string, ids, width)
        # How much smaller than the string's own id: mostly 0, which packs well.
        less = ids[of].view(np.uint64) - first.view(np.uint64)
        ends = np.cumsum([int(c.sum()) for c in counts])[:-1]
        return _message([(c, b, None, None, None, x.tobytes()) for c, b, x in zip(
            table["chunk"].to_pylist(), table["bucket"].to_pylist(), np.split(less, ends), strict=True)])

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        s = Strings(table, common, width)
        begin = np.cumsum([0, *s.count])
        first = np.repeat(s.first, s.count)
        less = dict(zip(answers["bucket"].to_pylist(), answers["ids"], strict=True))
        for b, i, j in bucket_runs(s.key[s.by_key], chunks):
            own = s.by_key[i:j]
            n = s.count[own]
            at = np.repeat(begin[own] - np.cumsum([0, *n[:-1]]), n) + np.arange(n.sum())
            first[at] = (first[at].view(np.uint64) - np.frombuffer(less[b].as_py(), np.uint64)).view(np.int64)
        place = np.repeat(begin[s.string] - s.run, s.length) + np.arange(len(s.window))
        repeated = s.window[first[place] < s.ids[s.words.doc[s.window]]]
        cover = np.zeros(len(s.words.hash) + 1, np.int64)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + width, -1)
        keep = np.cumsum(cover[:-1]) == 0

        out = []
        for i, text in enumerate(s.texts):
            a, b = s.words.first[i], s.words.first[i + 1]
            own = keep[a:b]
            kept = b" ".join(text.split() if own.all() else compress(text.split(), own.tolist()))
            out.append((None if s.ids[i] == NO_ID else int(s.ids[i]), int(b - a), int((~own).sum()),
                        hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace") if with_text else None))
        types = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string(), "kept_text": pa.string()}
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types.values(), strict=True)], names=list(types))

    return ask_corpus(docs.select("doc_id", "text"), chunks, "text binary, size int, windows binary, ids binary", ask, answer, finish,
                      "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")


def _message(rows: list[tuple]) -> pa.Table:
    types = {"chunk": pa.int32(), "bucket": pa.int32(), "text": pa.binary(), "size": pa.int32(), "windows": pa.binary(), "ids": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))
