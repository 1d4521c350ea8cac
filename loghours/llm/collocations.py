"""Phrases whose words occur together more often than chance explains.

Every word of a text begins a suffix: that word and up to four more of the same piece. The
suffixes are routed by their leading words, so all occurrences of a phrase meet in one place.
There a multikey three-way quicksort splits them: a partition is cut at a pivot word into
smaller, equal and greater ones, and the equal part goes on with the next word. The size of
an equal part is the count of a phrase. Parts that are too small are left unsorted, which
most of them are.

A word or phrase that begins very many suffixes is counted where the texts are, and its
suffixes are routed by one more word. Which ones these are is looked up in some documents;
it changes the way suffixes travel, not the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loghours.llm.exchange import chunk_count
from loghours.llm.words import Words, scatter
from loghours.plans.store import store

LONGEST = 5
CHUNK_BYTES = 8_000_000
# Beginnings of at least this share of the suffixes of about so many documents are hot.
HOT_SHARE, LOOKED_AT = 1 / 256, 1_000
# Marks and line breaks end a piece; tabs separate words as spaces do.
PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
MESSAGE = {"lang": pa.string(), "bucket": pa.int32(), "words": pa.binary(), "size": pa.int32(), "codes": pa.binary(),
           "width": pa.int32(), "rows": pa.int32(), "counts": pa.binary()}


class Suffixes:
    """The distinct suffixes of some texts in one language, and how often each occurs."""

    def __init__(self, lang: str, texts: list[bytes]):
        words = Words([t.lower().translate(PIECES) for t in texts])
        self.total = n = len(words.start)
        piece = np.cumsum(np.frombuffer(words.buffer, np.uint8) == 10)[words.start]
        names, first, code = np.unique(words.hash, return_index=True, return_inverse=True)
        #: The distinct words; code 0 stands for the end of a piece.
        self.words = [b"", *[words.buffer[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]]
        columns = np.zeros((LONGEST, n), np.uint64)
        for k in range(min(LONGEST, n)):
            columns[k, :n - k] = np.where(piece[k:] == piece[:n - k], code[k:] + 1, 0)
        # Codes of up to 21 bits fit in two numbers to sort by.
        keys = columns[0] << np.uint64(42) | columns[1] << np.uint64(21) | columns[2], columns[3] << np.uint64(21) | columns[4]
        order = np.lexsort(keys[::-1])
        new = np.ones(n, bool)
        new[1:] = (np.diff(keys[0][order]) != 0) | (np.diff(keys[1][order]) != 0)
        begins = np.flatnonzero(new)
        self.codes = columns[:, order[begins]].astype(np.int32)
        self.counts = np.diff([*begins, n])
        #: A hash of the first 1, 2, ... words of each suffix, which the language is part of.
        spelled = np.concatenate([[np.uint64(0)], names])
        state = Words([lang.encode() or b"?"]).hash[:1]
        self.begins = [state := scatter(state * np.uint64(0x9E3779B97F4A7C15) + spelled[c]) for c in self.codes]

    def phrase(self, row: int, length: int) -> bytes:
        return b" ".join(self.words[c] for c in self.codes[:length, row].tolist())


def _by_language(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[Suffixes | tuple[str, Suffixes]]:
    """(language, suffixes) of one stretch of documents after the other."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            held.setdefault(lang, []).append(text.encode("utf-8", "surrogatepass"))
            size += len(text)
            if size > chunk_bytes:
                yield from ((k, Suffixes(k, texts)) for k, texts in held.items())
                held, size = {}, 0
    yield from ((k, Suffixes(k, texts)) for k, texts in held.items())


def hot_beginnings(docs: DataFrame) -> np.ndarray:
    """Hashes of the words and phrases that begin very many suffixes."""
    every = max(1, docs.count() // LOOKED_AT)

    def count(batches):
        for _, s in _by_language(batches, CHUNK_BYTES):
            for depth, begin in enumerate(s.begins[:-1]):
                own = s.codes[depth] > 0
                names, at = np.unique(begin[own], return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(names.view(np.int64)), pa.array(np.bincount(at, s.counts[own], len(names)).astype(np.int64))], ["h", "n"])

    seen = docs.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).mapInArrow(count, "h bigint, n bigint")
    total = seen.agg(F.sum("n")).first()[0] or 0  # of up to four beginnings a suffix
    hot = seen.groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") > max(LOOKED_AT, total / 4 * HOT_SHARE))
    return np.sort(np.array([r["h"] for r in hot.select("h").collect()], np.int64).view(np.uint64))


def equal_parts(codes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sort the columns of `codes` by multikey three-way quicksort, all partitions at a time.

    Yields (a column of the part, its equal words, its count) for every equal part with a count
    of at least `least`. Smaller partitions are abandoned.
    """
    row = np.arange(codes.shape[1])
    begin, depth = np.zeros(min(1, len(row)), np.int64), np.zeros(min(1, len(row)), np.int64)
    while len(row):
        length = np.diff([*begin, len(row)])
        part = np.repeat(np.arange(len(begin)), length)
        key = codes[depth[part], row]
        pivot = key[begin + length // 2]
        # 0, 1, 2: smaller than the pivot, equal, greater.
        side = 3 * part + 1 + np.sign(key - pivot[part])
        size = np.bincount(side, minlength=3 * len(begin))
        weight = np.bincount(side, counts[row], 3 * len(begin)).astype(np.int64)
        keep = weight >= least
        keep[1::3] &= pivot > 0
        equal = np.flatnonzero(keep[1::3])
        stay = keep[side]
        order = np.argsort(side[stay], kind="stable")
        row = row[stay][order]
        kept = np.flatnonzero(keep)
        begin = np.cumsum([0, *size[kept]])[:-1]
        depth = depth[kept // 3] + (kept % 3 == 1)
        is_equal = kept % 3 == 1
        if len(equal):
            yield row[begin[is_equal]], depth[is_equal], weight[kept[is_equal]]
        # Phrases of full length are done.
        done = depth == len(codes)
        if done.any():
            going = np.repeat(~done, size[kept])
            row, begin = row[going], np.cumsum([0, *size[kept][~done]])[:-1]
            depth = depth[~done]


def phrase_counts(docs: DataFrame, least: int, buckets: int | None = None, hot: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, count) of every phrase of 1 to 5 words that occurs at least `least` times,
    and of the empty phrase, whose count is that of all words. Words are joined by spaces."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = buckets or chunk_count(docs, CHUNK_BYTES)
    hot = hot_beginnings(docs) if hot is None else hot

    def route(batches):
        for lang, s in _by_language(batches, CHUNK_BYTES):
            # How many leading words route each suffix: one more than are hot.
            used, key = np.ones(len(s.counts), np.int8), s.begins[0].copy()
            phrases, totals = [b""], [s.total]
            on = np.arange(len(s.counts))
            for depth in range(1, LONGEST):
                on = on[np.isin(s.begins[depth - 1][on], hot) & (s.codes[depth - 1][on] > 0)]
                _, first, at = np.unique(s.begins[depth - 1][on], return_index=True, return_inverse=True)
                phrases += [s.phrase(i, depth) for i in on[first].tolist()]
                totals += np.bincount(at, s.counts[on], len(first)).astype(np.int64).tolist()
                used[on], key[on] = depth + 1, s.begins[depth][on]
            body = b"\n".join(phrases)
            rows = [(lang, int(key[0] % np.uint64(buckets)) if len(key) else 0, pa.compress(body, "zstd", asbytes=True), len(body),
                     None, 0, len(phrases), np.array(totals, np.int64).tobytes())]
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            names, begins = np.unique(bucket[order], return_index=True)
            place = np.zeros(len(s.words), np.int64)
            for b, i, j in zip(names.tolist(), begins.tolist(), [*begins[1:].tolist(), len(order)], strict=True):
                codes = s.codes[:, order[i:j]]
                own = np.unique(np.append(codes, 0))
                place[own] = np.arange(len(own))
                width = 2 if len(own) < 2**16 else 4
                body = b"\n".join([s.words[c] for c in own.tolist()])
                packed = place[codes].astype(f"u{width}").tobytes() + used[order[i:j]].tobytes()
                rows.append((lang, b, pa.compress(body, "zstd", asbytes=True), len(body), pa.compress(packed, "zstd", asbytes=True),
                             width, j - i, pa.compress(s.counts[order[i:j]].astype(np.int32).tobytes(), "zstd", asbytes=True)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), MESSAGE.values(), strict=True)], list(MESSAGE))

    def count(table: pa.Table) -> pa.Table:
        phrases: list[str] = []
        counts: list[int] = []
        words, codes, used, weights = [], [], [], []
        for m in table.to_pylist():
            own = pa.decompress(m["words"], m["size"], "zstd", asbytes=True).split(b"\n")
            if m["codes"] is None:
                phrases += [p.decode("utf-8", "replace") for p in own]
                counts += np.frombuffer(m["counts"], np.int64).tolist()
                continue
            data = pa.decompress(m["codes"], m["rows"] * (LONGEST * m["width"] + 1), "zstd", asbytes=True)
            words.append(pa.array(own, pa.binary()))
            codes.append(np.frombuffer(data, f"u{m['width']}", LONGEST * m["rows"]).reshape(LONGEST, -1))
            used.append(np.frombuffer(data, np.int8, m["rows"], LONGEST * m["width"] * m["rows"]))
            weights.append(np.frombuffer(pa.decompress(m["counts"], 4 * m["rows"], "zstd", asbytes=True), np.int32))
        if words:
            # Every message begins with the empty word, so it keeps the code 0.
            named = pa.chunked_array(words).combine_chunks().dictionary_encode()
            names, at = named.dictionary.to_pylist(), np.split(named.indices.to_numpy(), np.cumsum([len(w) for w in words])[:-1])
            every = np.concatenate([a[c] for a, c in zip(at, codes, strict=True)], axis=1)
            routed = np.concatenate(used)
            for row, length, n in equal_parts(every, np.concatenate(weights), least):
                whole = routed[row] <= length  # shorter phrases were counted before routing
                for r, k, c in zip(row[whole].tolist(), length[whole].tolist(), n[whole].tolist(), strict=True):
                    phrases.append(b" ".join([names[i] for i in every[:k, r].tolist()]).decode("utf-8", "replace"))
                    counts.append(c)
        return pa.table([pa.array([table["lang"][0].as_py()] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                         pa.array(counts, pa.int64())], names=["lang", "phrase", "count"])

    schema = "lang string, bucket int, words binary, size int, codes binary, width int, rows int, counts binary"
    return docs.mapInArrow(route, schema).groupBy("lang", "bucket").applyInArrow(
        count, "lang string, phrase string, count bigint").groupBy("lang", "phrase").agg(
        F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("phrase") == ""))


def _words(phrase: str) -> Column:
    return F.split(phrase, " ")


def _top(phrases: DataFrame, most: int) -> DataFrame:
    """The first `most` phrases of each language with their rank. Ranking is done in parts before
    it is done over all, so that no task sorts all phrases of a language."""
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= most).drop("part")
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).where(
        F.col("rank") <= most)


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, absorbed_percent: int = 100,
                 buckets: int | None = None, hot: np.ndarray | None = None) -> DataFrame:
    """The `most` best phrases of 2 to 5 words of each language: lang, rank, phrase, a, l, r, n, score.

    a is the count of the phrase, l and r those of its two parts at the cut that explains it
    best, n that of all words, and score how many thousandths of the chance expectation a is.
    A phrase is left out if a longer one has at least `absorbed_percent` of its occurrences.
    A null text has no words; a null language is `und`.
    """
    counts = store(docs.sparkSession, phrase_counts(docs, least, buckets, hot), "phrase_counts")
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    long = counts.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("count").alias("a"))

    words = _words("phrase")
    cuts = long.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    a, n, l, r = (F.col(c).cast("decimal(19,0)") for c in "anlr")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn(
        "score", F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, l * r))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase occurs at least as often as any longer one with it, so one more word tells enough.
    size = F.size(words)
    inner = long.where(size > 2).select("lang", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), size - 1), " "), F.array_join(F.slice(words, F.lit(2), size - 1), " "))).alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    return _top(free.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
