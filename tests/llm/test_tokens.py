"""Token ids and counts against the vocabulary's own library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loghours.llm import packing, tokens

PATH = tokens.vocabulary_path()
LIBRARY = Tokenizer.from_file(PATH)
TEXTS = ["", " ", "a", "  b", "a  b", "a\n\n b ", "it's we'll 'tis 's", "naïve ÉCOLE 日本語 😀!", "x<|endoftext|>y", "<|endof",
         "the them theme. Then,\nthey're\tgone now ", "a" * 300, "%%% *** 12345 3.14", "\r\n\r\n", "　x　　y"]
ANY_TEXT = st.text(st.sampled_from("aeth 's\n\t.%1é日 <|>"), max_size=25)


def library_count(text: str) -> int:
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("text", TEXTS)
def test_every_prefix_has_the_librarys_count(text):
    counts = tokens.prefix_counts(PATH).prefixes(text)
    assert counts == [library_count(text[:k]) for k in range(1, len(text) + 1)]


@settings(max_examples=400, deadline=None)
@given(ANY_TEXT)
def test_counts_ids_and_prefixes_of_any_text(text):
    counts = tokens.prefix_counts(PATH)
    assert counts.count(text) == library_count(text)
    assert counts.prefixes(text) == [library_count(text[:k]) for k in range(1, len(text) + 1)]
    ids = np.frombuffer(tokens.token_ids(PATH).encode(text), "<u4")
    assert ids.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(ANY_TEXT, st.integers(0, 12))
def test_fitting_prefix_keeps_to_the_budget(text, budget):
    fits = tokens.prefix_counts(PATH).fitting(text, budget)
    assert library_count(text[:fits]) <= budget or not text[:fits].strip()


def test_count_tokens_of_odd_rows(spark):
    rows = [(1, None, 7), (2, "", 7), (2, "", 7), (None, "two words", 7), (4, "word " * 600, 7)]
    got = tokens.count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int"))
    assert sorted(map(tuple, got.drop("fitting_chars").collect()), key=str) == sorted(
        [(1, 0, 0, False), (2, 0, 0, False), (2, 0, 0, False), (None, 9, 2, False), (4, 3000, library_count("word " * 600), True)], key=str)


def test_pieces_and_plan():
    assert packing.cut(5, 4) == [(0, 1), (1, 4)]
    assert packing.cut(8, 4) == [(0, 4), (4, 4)]
    plan = packing.plan_sequences({10: 1, 6: 2, 3: 1, 1: 1, 2: 3}, 10)
    assert sum(times for _, times in plan) == 4  # 32 tokens need at least 4 sequences of 10


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30), max_size=12))
def test_plan_uses_all_pieces_once_and_no_sequence_overflows(counts):
    plan = packing.plan_sequences(counts, 20)
    used = {length: sum(times * made.count(length) for made, times in plan) for length in counts}
    assert used == counts and all(sum(made) <= 20 and times > 0 for made, times in plan)


def test_packed_sequences_hold_every_document_again(spark):
    rows = [(i, f"text number {i} " * (i * 37 % 400), "s") for i in range(60)] + [(60, None, "s"), (3, "repeated id", "s"), (None, "no id", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, offset string")
    packed = packing.pack_documents(docs, 256, with_ids=True).cache()
    made = {r["sequence_id"]: np.frombuffer(bytes(r["ids"]), "<u4") for r in packing.sequences(packed).collect()}
    assert max(map(len, made.values())) <= 256
    found: dict[tuple, list] = {}
    for r in packed.collect():
        part = made[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        found.setdefault(r["doc_id"], []).append((r["piece"], part.tolist()))
    for doc_id, text, _ in rows:
        if doc_id not in (3,):
            ids = LIBRARY.encode(text or "", add_special_tokens=False).ids + [0]
            assert sum((p for _, p in sorted(found[doc_id])), []) == ids
    total = sum(map(len, made.values()))
    assert len(made) <= -(-total // 256) + 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(empty).count() == 0
    assert tokens.count_tokens(empty).count() == 0


def test_vocabulary_folder_is_taken_from_the_environment():
    assert PATH == os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
