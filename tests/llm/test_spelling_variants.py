"""Spelling variants equal a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from demandcast.llm import spelling_variants as sv


def near(a, b):
    """Whether two words differ by exactly one letter added, dropped or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(occurrences):
    n = {w: k for w, k in Counter(w for w in occurrences if w).items() if k >= 2 and len(w) >= 7}
    forms, rows = {}, []
    around = {w: [v for v in n if near(w, v)] for w in n}
    for w in n:
        best = min(around[w], key=lambda v: (-n[v], v), default=None)
        forms[w] = best if best and n[best] >= 10 * n[w] else None
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n[w], len(around[w]), n[forms[w]] if forms[w] else None))
    return sorted(rows)


def made_up_words(seed):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 10))) for _ in range(60)]
    stems += ["a" * k for k in range(5, 16)] + ["abcdefgh" * 200, "abcdefgh" * 200 + "x", "z" + "abcdefgh" * 200]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 2, 3, 30, 400])
        for _ in range(4):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", "b", stem[at] + "a"]) + stem[at + 1:]] * rng.choice([1, 2, 25])
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    words = made_up_words(seed) + [None, ""]
    got = sv.group_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted(tuple(r) for r in got.collect()) == expected(words)


def test_no_words(spark):
    assert sv.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ça va-t-il? ÉTÉ x2y"), (2, None), (3, ""), (None, "Abc")], "doc_id long, text string")
    assert sorted((tuple(r) for r in sv.letter_runs(docs).collect()), key=str) == sorted(
        [(1, w) for w in ["Ça", "va", "t", "il", "ÉtÉ", "x", "y"]] + [(None, "abc")], key=str)
