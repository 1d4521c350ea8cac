"""Phrases must be those of a plain count over all texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from loghours.llm.collocations import collocations, hot_beginnings


def plain(rows, least, most):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    count[lang, " ".join(words[i:i + k])] += 1
    candidates = {p: a for p, a in count.items() if " " in p[1] and a >= least}
    out = {}
    for (lang, phrase), a in candidates.items():
        words = phrase.split(" ")
        if any(g == lang and f >= a and len(q) > len(phrase) and f" {phrase} " in f" {q} " for (g, q), f in candidates.items()):
            continue
        cuts = [(count[lang, " ".join(words[:k])], count[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, phrase.encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
            for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    # Made-up texts over few words, one of them in a third of all places, and a passage that repeats.
    words = ["the"] * 8 + "The of Ünder on at,  x\ty! été a\x0bb c\x85d e f new york".split(" ") + ["new york", "z."]
    texts = [" ".join(draw.choices(words, k=draw.randrange(80))) for _ in range(300)]
    return [("en", None), (None, "New York. new york"), ("de", ""), ("en", " , "), ("en", "one long passage here " * 50),
            *[(draw.choice(["en", "de", None]), t) for t in texts]]


@pytest.mark.parametrize(("buckets", "all_hot"), [(1, False), (7, False), (5, True)])
def test_phrases_equal_a_plain_count(spark, rows, buckets, all_hot):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3)
    hot = np.array([], np.uint64)
    if all_hot:  # every beginning of two thirds of all hashes is routed by more words
        from loghours.llm.collocations import Suffixes
        hot = np.unique(np.concatenate([b for lang in ("en", "de", "und") for b in Suffixes(
            lang, [(t or "").encode() for g, t in rows if (g or "und") == lang]).begins]))
        hot = hot[hot % np.uint64(3) > 0]
    found = collocations(docs, least=6, most=40, buckets=buckets, hot=hot)
    assert {tuple(r) for r in found.collect()} == plain(rows, 6, 40)


def test_hot_beginnings_and_empty_tables(spark, rows):
    docs = spark.createDataFrame([("en", "the end of the day " * 3000)], "lang string, text string")
    assert len(hot_beginnings(docs)) > 4
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs, least=3000).where("phrase = 'the end of the day'").count() == 1
