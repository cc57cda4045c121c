"""Spelling groups against words compared one by one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from dinerlake.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def _expected(runs):
    n = {w: c for w, c in Counter(runs).items() if w and len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def _found(frame):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in frame.collect()}


@pytest.mark.parametrize("crowd", [spelling.HALF_WORDS, 3])
def test_groups_of_made_up_words(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "HALF_WORDS", crowd)
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 2000)
    pick = random.Random(crowd)
    words = ["".join(pick.choices("abé", k=pick.randint(3, 8))) for _ in range(600)]
    runs = [w for w in words for _ in range(int(pick.paretovariate(0.7)) % 500)]
    frame = spark.createDataFrame([(w, "x", 1) for w in runs], "word string, near string, n int")
    assert _found(spelling.spelling_forms(frame)) == _expected(runs)


def test_odd_words(spark):
    # Made-up runs: long and periodic words, ties, nulls, words that are too short or too rare.
    long = "ab" * 1_000
    runs = [long] * 3 + [long + "a"] * 6 + ["a" * 1_999] * 3 + ["a" * 2_000] * 3 + [None] * 5 + ["four"] * 9 + ["single"]
    runs += ["colour"] * 3 + ["color"] * 6 + ["colors"] * 6 + ["colouur"] * 3
    frame = spark.createDataFrame([(w,) for w in runs], "word string")
    found = _found(spelling.spelling_forms(frame))
    assert found == _expected(runs)
    assert found["colour"][2] == "color" and found[long][2] == long + "a"
    assert spelling.spelling_forms(frame.limit(0)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été's BIG×day, Éa1b\nc"), (2, None), (None, "x")], "doc_id long, text string")
    runs = [(r.doc_id, r.word) for r in spelling.letter_runs(docs).collect()]
    assert runs == [(1, "Été"), (1, "s"), (1, "big×day"), (1, "Éa"), (1, "b"), (1, "c"), (None, "x")]
