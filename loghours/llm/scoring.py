"""Log-probabilities of whole texts under a trigram model of the corpus.

The model is a weighted automaton. Each known bigram and each known token is a state. From a
state an arc leads to every token that followed it in training. A failure arc leads from a
bigram to its last token, and from a token to the root, which has an arc for every token.
Reading a text left to right, the state is the two tokens just read, and the weights of the
arcs taken add up to the text's log-probability.

Arcs are smoothed by deleted interpolation: a failure arc weighs what share of training
trigrams, or bigrams, occurred nowhere else, the rest of the weight is shared by how often a token
followed. The counts grow with the corpus, so no machine holds the whole automaton: each
chunk of documents gets just the states and arcs that its texts pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghours.llm.exchange import ask_corpus, bucket_runs, chunk_count
from loghours.llm.words import Words, scatter

END = np.uint64(0x5EED_0E0F_7E87_0001)
# The lowest two bits of a key tell tokens, bigrams and trigrams apart.
LEVEL = np.uint64(3)
TOKEN, PAIR, TRIPLE = np.uint64(0), np.uint64(1), np.uint64(2)


class Sequence:
    """Tokens of a chunk's texts: A-Z in lower case, an end after each text. The token
    before a text is an end as well."""

    def __init__(self, table: pa.Table):
        texts = [(t.as_py() or "").encode("utf-8", "surrogatepass").lower() for t in table["text"]]
        words = Words(texts)
        self.first = words.first[:-1] + np.arange(len(texts))
        tokens = np.full(len(words.hash) + len(texts), END)
        tokens[np.arange(len(words.hash)) + words.doc] = words.hash
        before = np.concatenate([[END], tokens[:-1]])
        pairs = scatter(before * np.uint64(0xD6E8FEB86659FD93) + tokens)
        #: The places that have two tokens before them; a text's first has only the end.
        self.inner = np.delete(np.arange(len(tokens)), self.first)
        triples = scatter(pairs[self.inner - 1] * np.uint64(0xA0761D6478BD642F) + tokens[self.inner])
        #: The distinct keys, and where among them each place's own are.
        self.keys, at = np.unique(np.concatenate(
            [tokens & ~LEVEL, pairs & ~LEVEL | PAIR, triples & ~LEVEL | TRIPLE]), return_inverse=True)
        self.token, self.pair, self.triple = np.split(at, [len(tokens), 2 * len(tokens)])
        self.before = np.concatenate([[np.searchsorted(self.keys, END & ~LEVEL)], self.token[:-1]])
        self.length = np.diff([*self.first, len(tokens)])


def score_texts(docs: DataFrame, held_out: Column, chunks: int | None = None) -> DataFrame:
    """For every row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where `held_out` is not true. base_score is that of
    single tokens with half a count added to each and to an unknown one. A null text is
    empty: just its end is scored.
    """
    chunks = chunks or chunk_count(docs)

    def ask(table: pa.Table) -> pa.Table:
        seq = Sequence(table)
        learn = np.repeat(~table["held_out"].to_numpy().astype(bool), seq.length)
        counts = sum(np.bincount(at, use, len(seq.keys)) for at, use in (
            (seq.token, learn), (seq.pair, learn), (seq.triple, learn[seq.inner]))).astype(np.int64)
        chunk = table["chunk"][0].as_py()
        return _message([(chunk, b, j - i, _packed_keys(seq.keys[i:j]), _packed(counts[i:j]), None)
                         for b, i, j in bucket_runs(seq.keys, chunks)])

    def answer(table: pa.Table) -> pa.Table:
        keys = [_unpacked_keys(k.as_py(), n) for k, n in zip(table["keys"], table["n"].to_pylist(), strict=True)]
        counts = np.concatenate([_unpacked(n, len(k)) for n, k in zip(table["counts"], keys, strict=True)])
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, counts, len(every)).astype(np.int64)
        tokens, pairs, triples = (totals[every & LEVEL == level] for level in (TOKEN, PAIR, TRIPLE))
        # Training tokens, distinct ones; training bigrams, those that occurred once; so for trigrams.
        sums = [int(x.sum()) for x in (tokens, tokens > 0, pairs, pairs == 1, triples, triples == 1)]
        back = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
        return _message([(c, b, len(n), None, _packed(n), None if i else sums) for i, (c, b, n) in enumerate(zip(
            table["chunk"].to_pylist(), table["bucket"].to_pylist(), back, strict=True))])

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        seq = Sequence(table)
        all_tokens, distinct, *seen = answers["totals"][0].as_py()
        packed = dict(zip(answers["bucket"].to_pylist(), answers["counts"], strict=True))
        counts = np.concatenate([_unpacked(packed[b], j - i) for b, i, j in bucket_runs(seq.keys, chunks)])

        root = (counts[seq.token] + 0.5) / (all_tokens + 0.5 * (distinct + 1))
        by_pair = _followed(counts[seq.pair], counts[seq.before], root, *seen[:2])
        chance = by_pair.copy()
        chance[seq.inner] = _followed(counts[seq.triple], counts[seq.pair[seq.inner - 1]], by_pair[seq.inner], *seen[2:])
        weight = np.log10(chance)

        def per_text(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x, seq.first)

        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": seq.length.astype(np.int64),
            "n_known": per_text((counts[seq.token] > 0).astype(np.int64)),
            "train_tokens": np.full(len(table), all_tokens, np.int64),
            "base_score": per_text(np.log10(root)), "score": per_text(weight)})

    return ask_corpus(
        docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")), chunks,
        "n int, keys binary, counts binary, sums array<bigint>", ask, answer, finish,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        totals=F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(6)]))


def _followed(followed: np.ndarray, state: np.ndarray, shorter: np.ndarray, every: int, once: int) -> np.ndarray:
    """Probabilities from states seen `state` times, of them `followed` times before the token;
    `shorter` are those where the failure arc leads. States never seen pass these on."""
    failure = min(max(once / max(every, 1), 0.01), 0.99)
    return np.where(state > 0, (1 - failure) * followed / np.maximum(state, 1) + failure * shorter, shorter)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them. The low five bytes of a step are random and stay as
    they are; the high three are mostly zero and pack."""
    steps = _by_byte(np.diff(keys, prepend=np.uint64(0)))
    return steps[:5].tobytes() + pa.compress(steps[5:].tobytes(), "zstd", asbytes=True)


def _unpacked_keys(data: bytes, n: int) -> np.ndarray:
    steps = data[:5 * n] + pa.decompress(data[5 * n:], 3 * n, "zstd", asbytes=True)
    return np.cumsum(_from_bytes(steps, n).view(np.uint64))


def _packed(counts: np.ndarray) -> bytes:
    """Counts are mostly small, so that their bytes pack well when equal places stand together."""
    return pa.compress(_by_byte(counts).tobytes(), "zstd", asbytes=True)


def _unpacked(data: pa.BinaryScalar, n: int) -> np.ndarray:
    return _from_bytes(pa.decompress(data.as_py(), 8 * n, "zstd", asbytes=True), n)


def _by_byte(numbers: np.ndarray) -> np.ndarray:
    """All lowest bytes, then all second ones, and so on."""
    return numbers.view(np.uint8).reshape(-1, 8).T


def _from_bytes(data: bytes, n: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, n).T).view(np.int64)[:, 0]


def _message(rows: list[tuple]) -> pa.Table:
    types = {"chunk": pa.int32(), "bucket": pa.int32(), "n": pa.int32(), "keys": pa.binary(), "counts": pa.binary(), "sums": pa.list_(pa.int64())}
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))
