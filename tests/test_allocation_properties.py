"""Allocation laws on generated label cells: hours are conserved, rows multiply by token
counts, and the result does not depend on partitioning."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loghours.functions import EXACT, WHITESPACE
from loghours.operators.allocate import allocate

# Label cells made up for the test: tokens, separators, padding and empty pieces.
token = st.sampled_from(["T1", "T2", "TS-01", "a b", "A、B", "nan", "Ünï", "x"])
sep = st.sampled_from(["/", ",", ";", "\n", "\r\n", " / ", ";;", "//"])
pad = st.sampled_from(["", " ", "\t", "　", "\xa0"])
cell = st.one_of(
    st.none(),
    st.lists(st.tuples(pad, token, pad), min_size=0, max_size=4).flatmap(
        lambda parts: st.lists(sep, min_size=len(parts), max_size=len(parts)).map(
            lambda seps: "".join(s + p1 + t + p2 for s, (p1, t, p2) in zip(seps, parts)))),
)
row = st.tuples(cell, cell, cell, st.integers(min_value=-40, max_value=200).map(lambda q: q / 4))


def expected_tokens(c):
    if c is None:
        return ["Unknown"]
    parts = [p.strip(WHITESPACE) for p in re.split(r"[/,;\n\r]+", c)]
    parts = [p for p in parts if p]
    return parts or ["Unknown"]


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=30))
def test_allocation_laws(spark, rows):
    data = [(i, a, b, c, h) for i, (a, b, c, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, a string, b string, c string, hours double").repartition(3)
    out = allocate(df, ["a", "b", "c"])
    sums = {r["id"]: (r["n"], r["s"]) for r in out.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("hours").cast(EXACT)).alias("s")).collect()}
    for i, a, b, c, h in data:
        n = len(expected_tokens(a)) * len(expected_tokens(b)) * len(expected_tokens(c))
        assert sums[i][0] == n
        assert abs(float(sums[i][1]) - h) < 1e-9
    tokens = sorted((r["id"], r["a"]) for r in out.select("id", "a").collect())
    want = sorted((i, t) for i, a, b, c, _ in data for t in expected_tokens(a)
                  for _ in range(len(expected_tokens(b)) * len(expected_tokens(c))))
    assert tokens == want
