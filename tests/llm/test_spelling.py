"""Spelling variants against comparing every two words, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marketspark.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def plain(words):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def variants(spark, words):
    runs = spark.createDataFrame([(w, 1) for w in words], "word string, near long")
    return sorted(tuple(r) for r in spelling.spelling_variants(runs).collect())


@pytest.mark.parametrize("index_words", [8, 20_000])
def test_equals_comparing_every_two_words(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    draw = random.Random(11)
    kinds = {"".join(draw.choice("abñ") for _ in range(draw.randint(4, 8))) for _ in range(150)} | {"común", "comun", "comunn"}
    words = [w for w in sorted(kinds) for _ in range(draw.choice([1, 3, 4, 7, 20, 90]))]
    assert variants(spark, words) == plain(words)


def test_chains_of_forms_end_at_one_root(spark):
    chain = ["abcde", "abcdx", "abcyx", "abzyx", "awzyx"]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2**i)] + [None] * 5
    found = {r[0]: r[2] for r in variants(spark, words)}
    assert found == dict.fromkeys(chain, "awzyx")
    assert variants(spark, []) == [] and variants(spark, ["abcde"] * 2) == []


def test_words_are_runs_of_letters(spark):
    rows = [(1, "El NIÑO, el niño-Árbol 9xĀb"), (1, None), (2, ""), (None, "×Z÷ a_b"), (3, "y" * 50_000)]
    got = spelling.word_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(1, w) for w in ["el", "niÑo", "el", "niño", "Árbol", "x", "b"]] + [(None, w) for w in ["×z÷", "a", "b"]]
    assert sorted(map(str, map(tuple, got.where("doc_id is distinct from 3").collect()))) == sorted(map(str, expected))
    assert got.where("doc_id = 3").first().word == "y" * 50_000
