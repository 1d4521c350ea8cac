"""Duplicate detection, mixing, passages and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loghours.llm import digest, exact, mixing, passages, scoring, simhash

rng = random.Random(11)
WORDS = [f"w{i}" for i in range(400)]
SHARED = " ".join(rng.choices(WORDS, k=60))


def long_text(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


BASE = [long_text(rng.randint(1, 120)) for _ in range(60)]
TEXTS = [*BASE, *BASE[:20], *(t + " tail" for t in BASE[10:40]), *(f"{long_text(9)} {SHARED}\n{long_text(7)}" for _ in range(15)),
         None, "", " \t", "one", "One", "\x1cnot\x85space one", long_text(5000)]
ROWS = [(i * 3 - 40, t, ["a", "b", None, "é"][i % 4]) for i, t in enumerate(TEXTS)]
ODD = [*ROWS, ROWS[5], (None, BASE[0], "a"), (None, long_text(30), "b")]
SCHEMA = "doc_id bigint, text string, size string"


def frame(spark, rows=ODD):
    return spark.createDataFrame(rows, SCHEMA).withColumn("source", F.col("size")).repartition(5)


def test_exact_groups_with_small_blocks(spark):
    docs = frame(spark).withColumn("row_id", F.monotonically_increasing_id())
    got = exact.exact_groups(docs, block_chars=16).collect()
    ids = {}
    for doc_id, text, _ in ODD:
        ids.setdefault(text or "", []).append(doc_id)
    assert len(got) == len(ODD)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): v for t, v in ids.items()}
    for r in got:
        group = by_hash[r["text_sha256"]]
        assert r["group_size"] == len(group) and r["keep_id"] == max((i for i in group if i is not None), default=None)
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert sum(r["kept"] for r in got) == len(ids)


def test_dropping_exact_copies_keeps_columns_and_one_of_each(spark):
    docs = frame(spark)
    left = exact.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r["text"] or "" for r in left.collect()) == Counter({t or "" for _, t, _ in ODD})


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_a_column_named_like_the_row_number_keeps_its_values(spark):
    docs = spark.createDataFrame([(7, 1, "a"), (8, 2, "a"), (9, 3, "b c")], "row_number_in_corpus bigint, doc_id bigint, text string")
    for drop, kept in ((exact.drop_exact_copies, {(8, 2, "a"), (9, 3, "b c")}), (simhash.drop_near_copies, {(7, 1, "a"), (9, 3, "b c")})):
        assert {tuple(r) for r in drop(docs).collect()} == kept


def test_near_groups_equal_all_pairs(spark):
    fps = [slow_fingerprint(t) for _, t, _ in ODD]
    label = list(range(len(ODD)))
    for _ in ODD:
        label = [min(label[j] for j in range(len(fps)) if (fps[i] ^ fps[j]).bit_count() <= 4) for i in range(len(fps))]
    want = Counter()
    for i, (doc_id, _, _) in enumerate(ODD):
        ids = [ODD[j][0] for j in range(len(ODD)) if label[j] == label[i] and ODD[j][0] is not None]
        want[doc_id, f"{fps[i]:016x}", min(ids, default=None)] += 1
    got = simhash.near_groups(frame(spark).select("doc_id", "text"))
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in got.collect()) == want
    assert simhash.drop_near_copies(frame(spark)).count() == len(set(label))


def test_slices_and_tiles_find_every_link(spark, monkeypatch):
    fps = np.array([rng.getrandbits(12) << rng.choice([0, 20, 45]) for _ in range(700)], np.uint64)
    for home in (np.ones(700, bool), np.arange(700) < 300):
        root = simhash.linked(fps, home, tile=32)
        label = np.arange(700)
        near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 4
        if not home.all():
            near &= home[:, None] != home[None, :]
        np.fill_diagonal(near, True)
        while True:
            new = np.where(near, label[None, :], 700).min(axis=1)
            if (new == label).all():
                break
            label = new
        assert len({*zip(label.tolist(), root.tolist(), strict=True)}) == len({*label.tolist()}) == len({*root.tolist()})
    monkeypatch.setattr(simhash, "SLICE", 20)
    signed = spark.createDataFrame([(int(x),) for x in np.unique(fps).view(np.int64)], "fp bigint")
    links = simhash.fingerprint_links(signed)
    assert links.count() > 0 and links.where("src = dst").count() == 0


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, "word " * rng.randint(0, 9), ["a", "b", None, "é", "c"][i % 5]) for i in range(4000)]
    docs = frame(spark, rows)
    targets = {r["source"]: r for r in mixing.source_targets(docs).collect()}
    size = Counter()
    for _, t, s in rows:
        size[s] += len(t.split())
    assert {s: r["source_size"] for s, r in targets.items()} == size
    assert sum(r["target"] for r in targets.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(r["target"] <= 2 * r["source_size"] for r in targets.values())
    mixed = mixing.mix_sources(docs)
    taken = Counter()
    for r in mixed.collect():
        taken[r["source"]] += len(r["text"].split())
    assert mixed.columns == docs.columns and Counter(mixed.collect()) == Counter(mixing.mix_sources(docs).collect())
    assert all(taken[s] == pytest.approx(r["target"], rel=0.1) for s, r in targets.items())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("everything_common", [False, True])
def test_passages_equal_brute_force(spark, everything_common):
    first = {}
    for i, t, _ in sorted(ODD, key=lambda r: -1e9 if r[0] is None else r[0]):
        words = (t or "").encode().split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), -1e9 if i is None else i)
    want = []
    for i, t, _ in ODD:
        words = (t or "").encode().split()
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < (-1e9 if i is None else i):
                gone.update(range(k, k + 13))
        want.append((str(i), len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    common = None
    if everything_common:
        words = passages.Words([(t or "").encode() for t in TEXTS])
        common = np.unique(passages._groups(words.hash))
    got = passages.remove_repeated_passages(frame(spark), chunks=4, common=common).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == sorted(want)


def test_fingerprints_follow_the_order_of_ids(spark):
    got = digest.fingerprint_documents(frame(spark, [*ROWS, (None, "no id", "a")]), ranges=7).collect()
    rows = [(None, "no id"), *((i, t or "") for i, t, _ in ROWS)]
    want = {i: hashlib.sha256((t[:len(t) - len(t) // 2] + rows[(k + 1) % len(rows)][1][:len(t) // 2]).encode()).hexdigest()
            for k, (i, t) in enumerate(rows)}
    assert {r["doc_id"]: r["edited_sha256"] for r in got} == want and len(got) == len(rows)
    of = {}
    for r in got:
        of.setdefault(dict(rows)[r["doc_id"]], set()).add(r["fingerprint"])
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    assert all(len(v) == 1 for v in of.values())
    long = [r for r in got if r["n_chars"] > 300]
    assert np.mean([r["near_edited"] for r in long]) > 0.3 + np.mean([r["near_next"] for r in long])


def test_equal_pairs_are_counted_exactly():
    data = np.frombuffer(random.Random(3).randbytes(300), np.uint8) % 7
    slow = [sum(n * (n - 1) // 2 for n in Counter(data[i:i + digest.WINDOW].tolist()).values()) for i in range(300 - digest.WINDOW + 1)]
    assert digest.equal_pairs(data).tolist() == slow


def test_empty_tables(spark):
    docs = frame(spark).limit(0)
    assert exact.drop_exact_copies(docs).count() == simhash.drop_near_copies(docs).count() == 0
    assert scoring.score_texts(docs, F.lit(False)).count() == passages.remove_repeated_passages(docs).count() == 0
    assert digest.fingerprint_documents(docs).count() == 0
