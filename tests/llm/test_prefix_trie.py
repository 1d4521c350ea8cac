"""The trie must be that of a plain walk over all conversations."""

import hashlib
import random

import pytest

from loghours.llm.prefix_trie import prefix_trie


def plain(convs):
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [] for p in members}
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def below(p):
        found = [below(q) for q in children[p]]
        return (sum(n for n, _ in found) or 1,
                sum(s for _, s in found) + (len(members[p]) - 1) * (len(p[-1][1]) if p else 0))

    def ends(p):
        return hashlib.sha256(",".join(str(c) for c in sorted(members[p]) if len(convs[c]) == len(p)).encode()).hexdigest()

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *below(p), ends(p))
                  for p, m in members.items())


@pytest.mark.parametrize("width", [None, 2**16])
def test_trie_equals_a_plain_walk(spark, width):
    draw = random.Random(3)
    # Made-up turns: few texts, so that conversations share beginnings, end inside others or are equal.
    said = [("user", "hé"), ("user", "hello"), ("", "hello"), ("a", ""), ("", "a")]
    convs = {c: [draw.choice(said[:2] if d < 2 else said) for d in range(draw.randrange(7))] for c in range(0, 3000, 7)}
    convs |= {5000 + c: convs[0] + [("user", f"only {c}")] * c for c in range(30)}
    rows = [(c, None if d == 0 else d, r or None, t or None, "x") for c, turns in convs.items() for d, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, digest string")
    none = spark.createDataFrame([(c,) for c, turns in convs.items() if not turns], "conv_id bigint")
    found = prefix_trie(turns, none, width).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found) == plain(convs)


def test_full_sketch_and_few_conversations(spark, monkeypatch):
    from loghours.llm import prefix_trie as module

    schema = "conv_id bigint, turn bigint, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    one = spark.createDataFrame([(4, 1, "user", "a"), (4, 2, "user", "b")], schema)
    assert sorted(tuple(r)[:7] for r in prefix_trie(one).collect()) == [(4, 0, None, 1, 1, 1, 0), (4, 1, 4, 1, 1, 1, 0), (4, 2, 4, 1, 0, 1, 0)]
    convs = {c: [("u", str(c % 5)), ("u", str(c % 50)), ("u", str(c))] for c in range(200)}
    turns = spark.createDataFrame([(c, d, r, t) for c, turns in convs.items() for d, (r, t) in enumerate(turns)], schema)
    # No estimate is ever one, so everything is grouped exactly.
    monkeypatch.setattr(module, "shared_counters", lambda paths, width: module.np.full(module.ROWS * width // 8, 255, "u1"))
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in prefix_trie(turns).collect()) == plain(convs)
