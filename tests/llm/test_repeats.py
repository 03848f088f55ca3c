"""Repeated strings found by sorting suffixes are those that counting finds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lookback.llm import repeats
from lookback.llm.repeats import remove_repeats, repeated_starts

LENGTH = 4
letters = st.sampled_from([b"a", b"b", b"\x00", b"\xff"])
pieces = st.lists(st.lists(letters, min_size=LENGTH, max_size=40).map(b"".join), max_size=6)


@settings(max_examples=300, deadline=None)
@given(pieces)
def test_repeated_starts_match_counts(texts):
    strings = [[t[i : i + LENGTH] for i in range(len(t) - LENGTH + 1)] for t in texts]
    counts = Counter(s for found in strings for s in found)
    got = [marks.tolist() for marks in repeated_starts(texts, LENGTH)]
    assert got == [[counts[s] > 1 for s in found] for found in strings]


@pytest.mark.parametrize("unit", [168, 169, 170])
@pytest.mark.parametrize("copies", [3, 4])
def test_repeats_of_one_unit_are_found(spark, unit, copies):
    line = "".join(np.random.default_rng(unit).choice(list("abcdefghij"), unit - 1)) + "\n"
    docs = spark.createDataFrame([(1, line * copies)], "doc_id bigint, text string")
    assert bytes(remove_repeats(spark, docs).first().kept) == b""


def test_large_files_are_counted_like_sorted_ones(spark, monkeypatch):
    rng = np.random.default_rng(5)
    noise = lambda: "".join(rng.choice(list("abcdefghij "), 150))
    phrase, shared = noise()[:120], noise() + noise()
    texts = [noise() + phrase + noise() for _ in range(30)] + [noise() + shared + noise() for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:1])), "doc_id bigint, text string")
    found = lambda: {r.doc_id: bytes(r.kept) for r in remove_repeats(spark, docs).collect()}
    want = found()
    calls = []
    monkeypatch.setattr(repeats, "LARGE_FILE", 1000)
    counted = repeats._counted
    monkeypatch.setattr(repeats, "_counted", lambda *a: calls.append(1) or counted(*a))
    assert found() == want and want[0] == b"" and calls


def test_rows_without_or_with_repeated_ids_lose_their_repeats(spark):
    rng = np.random.default_rng(6)
    noise = lambda n: "".join(rng.choice(list("abcdefghij "), n))
    shared = noise(250)
    # Different digits beside the shared string, so that it ends there.
    texts = [f"{noise(90)}{i}{shared}{i}{noise(90)}" for i in range(3)] + [noise(400)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (None, texts[3]), (8, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = remove_repeats(spark, docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (0, 250), (0, 250), (7, 250), (8, 0)]
    twice = spark.createDataFrame([(7, texts[3])] * 5, docs.schema)
    assert [r.n_removed for r in remove_repeats(spark, twice).collect()] == [400] * 5


def test_repeats_are_found_whatever_the_size_of_the_filter(spark, monkeypatch):
    rng = np.random.default_rng(7)
    texts = ["".join(rng.choice(list("abcdefghij "), 300)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:9])], "doc_id bigint, text string")
    sizes = []
    for fewest, each in ((1 << 20, 32), (1 << 16, 1 << 17)):
        monkeypatch.setattr(repeats, "FEWEST_BITS", fewest)
        monkeypatch.setattr(repeats, "BITS_EACH", each)
        made = repeats._filter(spark, repeats._filed(docs, repeats.LENGTH, None))
        sizes.append(len(made))
        gone = {r.doc_id for r in remove_repeats(spark, docs).where("n_removed = 300").collect()}
        assert gone == {*range(9), *range(40, 49)}
    assert sizes[0] != sizes[1]
