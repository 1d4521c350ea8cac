"""The ordinal classifier and the language centroids on held-out rows made for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from loghours.llm import language, quality

GOOD = "river stone lamp quiet garden window morning paper bridge letter road music winter table".split()
INSULTS = ["numpty", "wazzock"]  # invented insults
LANGS = {"xx": "baro kelu mitan dosa renki", "yy": "schong welt tropf unze grau", "zz": "ñoca liera hués pañel ojo"}


def text(rng: random.Random, grade: int) -> str:
    words = rng.choices(GOOD, k=rng.randint(20, 60))
    if grade == 0:
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(w + "%%%" if grade == 1 else w for w in words)


def test_held_out_grades(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, i % 3), i % 3) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame(
        [(i, int(g != 1), int(g == 0)) for i, _, g in rows if i < 400] + [(None, 1, 0), (1, None, 1), (2, 1, None)],
        "doc_id bigint, quality int, toxic int")
    got = quality.judge(docs, quality.fit_quality(docs, labels)).select("doc_id", "quality_row.*").collect()
    right = [r["kept"] == (r["doc_id"] % 3 == 2) for r in got if r["doc_id"] >= 400]
    assert np.mean(right) > 0.97
    assert all(0 <= r["good"] <= 1 and 0 <= r["expected_grade"] <= 2 for r in got)


def test_insults_in_few_rated_texts_count():
    rng = random.Random(7)
    insults = [*INSULTS, "plonkard", "dweezle"]  # invented as well, each in four rated texts
    rated = [(text(rng, 2), 2) for _ in range(70)] + [(f"{text(rng, 2)} {w}", 0) for w in insults for _ in range(4)]
    model = quality.OrdinalModel.fit([np.array(quality._places(t)) for t, _ in rated], np.array([g for _, g in rated]))

    def good(texts: list[str]) -> np.ndarray:
        return model.at_least(np.array([model.weights[quality._places(t)].sum() for t in texts]))[:, -1]

    fresh = [text(rng, 2) for _ in range(100)]
    assert np.mean(good(fresh) >= 0.5) > 0.95
    assert all(np.mean(good([f"{t} {w}" for t in fresh]) < 0.5) > 0.8 for w in insults)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "words", "c")], "doc_id bigint, text string, quality_row string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality.drop_low_quality(docs, none).columns == docs.columns
    assert quality.drop_low_quality(docs, none).count() == 3  # nothing was learned, so nothing is dropped
    assert quality.drop_low_quality(docs.limit(0), none).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(LANGS[lang].split(), k=30)), lang) for i in range(150) for lang in [list(LANGS)[i % 3]]]
    rows += [(1000, None, "xx"), (1001, "12 %", "yy"), (1002, "baro kelu mitan", None), (None, "schong welt", "yy")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs, F.col("doc_id") % 4 == 0).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:150])
    assert got[1000]["lang_pred"] == got[1001]["lang_pred"] == "und"
    assert got[1002]["lang_pred"] == "xx" and got[None]["lang_pred"] == "yy"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.identify_languages(docs.limit(0), F.lit(False)).count() == 0


def test_language_of_a_very_long_repetitive_text(spark):
    long = "baro " * 65_536
    docs = spark.createDataFrame([(1, long, "xx"), (2, "schong welt tropf", "yy"), (3, long, None)], "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs, F.lit(False)).collect()}
    assert got[3]["lang_pred"] == "xx" and got[3]["score"] > 0.999


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, "the end of the day", "en") for i in range(30)] + [(90, "½ ²³ ①", "en"), (91, "12 _!", None), (92, None, "en"), (93, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, F.col("doc_id") >= 90).collect()}
    assert [got[i] for i in (90, 91, 92, 93)] == ["und", "und", "und", "en"]
