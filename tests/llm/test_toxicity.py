"""Toxic phrases are learned from labelled texts. All sentences here are made up for
the tests: random words, with an invented insult or threat in the toxic ones."""

from __future__ import annotations

import numpy as np
import pytest

from lookback.llm import toxicity

RNG = np.random.default_rng(3)


def sentence(*extra: str, size: int = 30) -> str:
    words = ["".join(RNG.choice(list("aeiourstnl"), RNG.integers(3, 8))) for _ in range(size)]
    words[size // 2 : size // 2] = extra
    return " ".join(words)


def learned(toxic, clean=lambda i: ()):
    texts = [sentence(*(toxic(i) if i % 4 == 0 else clean(i))) for i in range(600)]
    return toxicity.fit(texts, np.array([int(i % 4 == 0) for i in range(600)]))


def test_an_insult_is_found_with_other_letters_between():
    model = learned(lambda i: ["gruzzbok"])
    forms = ["gruzzbok", "GRUZZBOK!", "gruzzxbok", "gruzzboks", "g.r.u.z.z.b.o.k", "g r u z z b o k"]
    assert (model.probabilities([sentence(f) for f in forms]) > 0.5).all()
    assert (model.probabilities([sentence() for _ in range(20)] + [None, "", "?!"]) < 0.3).all()


def test_a_threat_of_harmless_words_is_found():
    # Each word stands in clean texts as often as in toxic ones, but never beside the others.
    threat = ["bring", "you", "down"]
    apart = lambda i: [threat[0], "lamp", threat[1], "lamp", threat[2]]
    model = learned(lambda i: threat, apart)
    assert (model.probabilities([sentence(*threat) for _ in range(10)]) > 0.5).mean() >= 0.9
    assert (model.probabilities([sentence(*apart(0)) for _ in range(10)]) < 0.5).mean() >= 0.9


def test_an_insult_that_clean_texts_quote_is_still_learned():
    model = learned(lambda i: ["gruzzbok"], lambda i: ["gruzzbok"] if i % 50 == 1 else [])
    assert (model.probabilities([sentence("gruzzbok") for _ in range(10)]) > 0.5).all()
    assert (model.probabilities([sentence() for _ in range(10)]) < 0.3).all()


def test_phrase_scores_are_similarities_summed_by_hand():
    weights = RNG.normal(size=toxicity.CLASSES**3).astype(np.float32)
    texts = ["one two  three", "", "a, bb!", "x" * 40]
    words = toxicity.words_of(texts)
    got = toxicity.phrase_scores(words, weights)
    for width in range(1, toxicity.WIDTH + 1):
        for first, size in enumerate(words.sizes(width)):
            if size:
                low = words.starts[first]
                phrase = words.codes[low : low + size].tobytes()
                assert got[width - 1, first] == pytest.approx(toxicity.similarities([phrase], weights[:, None])[0, 0], abs=1e-4)
            else:
                assert got[width - 1, first] == -9
    assert [(got[0][words.text == t] > -9).sum() for t in range(4)] == [3, 0, 2, 3]


def test_long_texts_are_scored_whole(monkeypatch):
    model = learned(lambda i: ["gruzzbok"])
    texts = [sentence("gruzzbok", size=900), sentence(size=900), "", sentence(size=5)]
    whole = model.summary(texts)
    monkeypatch.setattr(toxicity, "BLOCK", 1000)
    cut = model.summary(texts)
    assert cut[:, 0] == pytest.approx(whole[:, 0], abs=1e-4) and len(cut) == 4


@pytest.mark.parametrize("label", [0, 1])
def test_one_class_only_gives_its_share(label):
    model = toxicity.fit(["some text", "another"], np.array([label, label]))
    assert model.probabilities(["some text", None]).round(3).tolist() == [label, label]


def test_tables_with_odd_rows_are_scored(spark):
    rows = [(i, sentence(*["gruzzbok"] * (i % 3 == 0)), i % 3 == 0) for i in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows] + [(1, None)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    odd = [(None, rows[0][1], "x"), (5, None, None), (5, "", "x"), (5, rows[1][1], "x"), (5, rows[1][1], "x")]
    odd = spark.createDataFrame(odd, docs.schema)
    scores = [r.score for r in toxicity.score(odd, model).collect()]
    assert len(scores) == 5 and sum(s > 0.5 for s in scores) == 1
    left = toxicity.keep_below(odd, model, 0.5)
    assert left.columns == docs.columns and left.count() == 4
    assert toxicity.score(odd.limit(0), model).count() == 0
    untrained = toxicity.train(docs.limit(0), labels)
    assert toxicity.score(odd, untrained).where("score < 0.3").count() == 5
