"""The tree of shared beginnings against a plain computation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from dinerlake.llm.conversation_tree import conversation_tree, ends_checksums

SCHEMA = "conv_id long, turn int, role string, text string, depth string, weight int"


def _rows(sequences):
    return [(c, k, role, text, "x", 7) for c, turns in sequences.items() for k, (role, text) in enumerate(turns)]


def _expected(sequences):
    members = defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        ends = sorted(c for c in convs if len(sequences[c]) == len(node))
        found[min(convs), len(node)] = (parent, len(convs), len(children), len(leaves), saved, ends)
    return found


def _found(tree):
    ends = defaultdict(list)
    for r in sorted(tree.ends.collect(), key=lambda r: r.part):
        ends[r.conv_id, r.depth] += r.conv_ids
    return {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, ends[r.conv_id, r.depth])
        for r in tree.nodes.collect()
    }


def test_tree_of_random_conversations(spark):
    # Made-up turns from a tiny stock, so that many conversations begin alike or are equal.
    pick = random.Random(3)
    stock = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", "")]
    ids = pick.sample(range(1_000_000), 300)
    sequences = {c: pick.choices(stock, k=pick.randint(0, 5)) for c in ids}
    turns = spark.createDataFrame(_rows(sequences), SCHEMA)
    tree = conversation_tree(turns, spark.createDataFrame([(c,) for c in [*ids, *ids, None]], "conv_id long"))
    expected = _expected(sequences)
    assert _found(tree) == expected
    sums = {(r.conv_id, r.depth): r.ends_sha256 for r in ends_checksums(tree.ends).collect()}
    assert sums == {n: hashlib.sha256(",".join(map(str, v[-1])).encode()).hexdigest() for n, v in expected.items() if v[-1]}


def test_odd_turns(spark):
    # Made-up rows: no number, equal numbers, repeated rows, no conversation, null role and text.
    rows = [(1, 5, "user", "x"), (1, None, None, None), (2, None, "", ""), (2, 5, "user", "x"), (None, 1, "user", "x")]
    rows += [(3, 1, "user", "same"), (3, 1, "user", "same"), (4, 1, "user", "one"), (4, 1, "user", "two"), (5, 1, "user", "two")]
    rows += [(5, 1, "user", "one")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = _found(conversation_tree(turns))
    assert found[1, 0][1:4] == (5, 3, 3)
    assert found[1, 2][-1] == [1, 2] and found[3, 2][-1] == [3] and found[4, 2][-1] == [4, 5]
    assert conversation_tree(turns.limit(0), turns.limit(0)).nodes.count() == 0


def test_long_conversation_and_equal_ones(spark):
    long = {1: [("user", str(k)) for k in range(3000)]} | {c: [("user", "0")] for c in range(2, 400_000, 1000)}
    found = _found(conversation_tree(spark.createDataFrame(_rows(long), SCHEMA)))
    assert len(found) == 3001 and found[1, 1][1:4] == (401, 1, 1) and found[1, 1][-1] == list(range(2, 400_000, 1000))
    assert found[1, 3000] == (1, 1, 0, 1, 0, [1])
