"""Sums over trees and shared beginnings of conversations against plain Python."""

import hashlib
import random
from collections import defaultdict

from epistar.llm.prefix_tree import conversation_tree
from epistar.llm.subtree_sums import subtree_sums

TURNS = "conv_id long, turn long, role string, text string, depth string"


def test_sums_over_chains_stars_and_random_trees(spark):
    r = random.Random(4)
    above = {(0, 0): None}  # nodes are (depth, number)
    for i in range(1, 40):
        above[i, i] = (i - 1, i - 1)  # one long chain
    for i in range(100, 160):
        up = r.choice([(0, 0), (20, 20), *list(above)[-9:]])
        above[up[0] + 1, i] = up
    above[0, 999] = None  # a tree of one node
    nodes = spark.createDataFrame([(n, p, n[1] + 1, -1) for n, p in above.items()],
                                  "node struct<depth:long, i:long>, parent struct<depth:long, i:long>, a long, b long")
    want = defaultdict(lambda: [0, 0])
    for node in above:
        at = node
        while at:
            want[at][0] += node[1] + 1
            want[at][1] -= 1
            at = above[at]
    assert {tuple(x.node): [x.a, x.b] for x in subtree_sums(nodes, ["a", "b"]).collect()} == want


def by_hand(rows, others):
    talks = defaultdict(list, {c: [] for c in others})
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: [turn[1:] for turn in sorted(v)] for c, v in talks.items()}
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for start, who in members.items():
        under = [k for k in members if k[:len(start)] == start]
        leaf = lambda k: not any(o[:-1] == k for o in members if o)
        ends = ",".join(str(c) for c in sorted(who) if len(talks[c]) == len(start))
        out.add((min(who), len(start), min(members[start[:-1]]) if start else None, len(who),
                 sum(1 for k in members if k and k[:-1] == start), sum(map(leaf, under)),
                 sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in under if k),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_tree_equals_plain_python(spark):
    # Made-up talk of one-letter turns, so that many beginnings are shared.
    r = random.Random(5)
    rows = [(c, t, r.choice("uva"), r.choice("xé")) for c in range(40) for t in range(r.randrange(6))]
    rows += [(50, t, "u", "x") for t in range(30)] + [(c, t, "u", "x") for c in (51, 52) for t in range(30)]
    rows += [(60, None, None, None), (60, 3, "u", None), (60, 3, "u", None), (None, 1, "u", "x"), (-7, 0, "u", "x")]
    table = spark.createDataFrame([(*row, "extra") for row in rows], TURNS)
    others = spark.createDataFrame([(70,), (71,), (50,), (None,)], "conv_id long")
    got = [tuple(x) for x in conversation_tree(table, others).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, [70, 71, 50])
    assert conversation_tree(table.limit(0)).count() == 0


def test_pieces_of_long_conversations_join(spark, monkeypatch):
    from epistar.llm import prefix_tree
    monkeypatch.setattr(prefix_tree, "STRETCH", 4)
    monkeypatch.setattr(prefix_tree, "PIECE", 3)
    rows = [(c, t, "u", "x") for c in range(9) for t in range(13 if c < 7 else 6)]
    table = spark.createDataFrame([(*row, None) for row in rows], TURNS)
    assert {tuple(x) for x in conversation_tree(table).collect()} == by_hand(rows, [])
