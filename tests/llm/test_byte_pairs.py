"""Ids must be those of the public library, and decode to the bytes of the text."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from loghours.llm.byte_pairs import decode_ids, encode_texts, read_ranks, vocabulary_path
from loghours.llm.tokens import SPLIT

# Made-up texts: spaces, contractions, several scripts, emoji, marks in rows, long words.
ODD = [None, "", " ", "\n\n  x", "It's we'll  don't", "Größe 北京大学 день", "a" * 700, "=" * 300 + "\t\t", "½ ² ①",
       "<|endoftext|> \x00\x00\x01", "👩‍👩‍👧 é", "x" * 50 + "Ωß" * 60, " 　  end ", "abcabcabc" * 40]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=read_ranks(vocabulary_path()), special_tokens={})


def test_ids_and_bytes_equal_those_of_the_library(spark, library):
    draw = random.Random(1)
    letters = "abthe  ...''s\n\t01ñéß中文а"
    texts = ODD + ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    encoded = encode_texts(docs.union(docs.limit(5)))
    rows = encoded.select("doc_id", "ids", decode_ids(F.col("ids")).alias("bytes")).collect()
    assert len(rows) == len(texts) + 5
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text
        assert bytes(row.bytes) == text.encode()


def test_empty_table_and_unknown_ids(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    ids = spark.createDataFrame([([60_000],), ([None],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in ids.select(decode_ids(F.col("ids"))).collect()] == [None, b"", b"", None]
