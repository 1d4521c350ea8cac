"""Components of long chains, and cells that look almost right."""

from __future__ import annotations

from pyspark.sql import functions as F

from loghours.functions.parse import parse_work_date
from loghours.functions.text import fold_label
from loghours.operators.graph import connected_components


def test_long_chains_and_lone_nodes(spark):
    chains = [(100 * k + i, 100 * k + i + 1) for k in range(3) for i in range(60)]
    nodes = spark.createDataFrame([(n,) for n in {x for e in chains for x in e} | {999}], "node bigint")
    got = connected_components(nodes, spark.createDataFrame(chains, "src bigint, dst bigint")).collect()
    assert {r["node"]: r["root"] for r in got} == {r["node"]: 999 if r["node"] == 999 else r["node"] // 100 * 100 for r in got}
    assert len(got) == 3 * 61 + 1


def test_date_with_a_line_feed_is_none(spark):
    df = spark.createDataFrame([("2024-01-05\n",), ("2024-01-05",)], "d string")
    assert [r[0] is None for r in df.select(parse_work_date("d")).collect()] == [True, False]


def test_labels_fold_like_python(spark):
    words = ["STRAẞE", "Straße", "ΟΔΟΣ", "Ana"]
    df = spark.createDataFrame([(w,) for w in words], "w string").select(fold_label(F.col("w")))
    assert [r[0] for r in df.collect()] == [w.casefold() for w in words]
