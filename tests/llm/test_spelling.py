"""Spelling variants against comparing all words with each other. The words are
made up for the test."""

from __future__ import annotations

import random

import pytest

from lookback.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, ratio=10):
    forms, result = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= ratio * n else None
        result[w] = (forms[w], n, len(near), -near[0][0] if forms[w] else None)
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        result[w] = (result[w][0], root, *result[w][1:])
    return result


@pytest.mark.parametrize("block", [2048, 5])
def test_variants_match_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TILE", 16)
    rng = random.Random(3)
    counts = {}
    for stem in ("abababab", "spelling", "éaéaéaéaé", "aaaaaaaaaaaa"):
        counts[stem] = 300
        for _ in range(60):
            w = list(rng.choice(list(counts)))
            at = rng.randrange(len(w))
            w[at : at + rng.randrange(2)] = rng.choice(["", "a", "b", "é", "中"])
            if len(w) >= 7:
                counts.setdefault("".join(w), rng.choice([2, 2, 3, 25, 30]))
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [("rarewords", "x"), ("short", "x"), ("short", "x"), (None, "x")]
    found = spelling.variants(spark, spark.createDataFrame(rows, "word string, form string"))
    got = {r["word"]: tuple(r)[1:] for r in found.collect()}
    assert got == plain_variants(counts)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Über-Été 9x Ab"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words_in(docs).collect()] == [(1, w) for w in ("Über", "Été", "x", "ab")]
    assert spelling.variants(spark, spelling.words_in(docs.limit(0))).count() == 0
