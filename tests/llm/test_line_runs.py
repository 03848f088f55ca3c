"""Repeated runs of lines against looking up every run of every text. The lines
are made up for the test."""

from __future__ import annotations

import random

from lookback.llm import line_runs


def plain_removal(texts, least):
    """Kept text per document: lines of any run that stands earlier and is large
    enough are gone."""
    seen: set = set()
    kept = []
    for text in texts:
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        gone: set = set()
        for a in range(len(filled)):
            for b in range(a + 1, len(filled) + 1):
                run = tuple(lines[i] for i in filled[a:b])
                if sum(c.isalnum() for line in run for c in line) >= least:
                    if run in seen:
                        gone |= set(filled[a:b])
                    seen.add(run)
        for a, b in zip(filled, filled[1:]):
            if {a, b} <= gone:
                gone |= set(range(a, b))
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return kept


def test_runs_match_looking_up_every_run(spark):
    rng = random.Random(8)
    lines = ["a", "bb", "ccc", "--", "", " ", "dddddd", "eeeeeeeee"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(60)]
    texts += [texts[3], None, "", "Yes\nNo", "x\nYes\nNo\ny"]
    ids = [*range(len(texts) - 1), None]
    df = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, row int").coalesce(1)
    for least in (4, 9):
        got = {r["doc_id"]: r for r in line_runs.remove_repeated_runs(spark, df, least).collect()}
        assert [got[i]["kept"] for i in ids] == plain_removal(texts, least)
        assert all(r["n_removed"] >= r["longest_run"] for r in got.values())


def test_a_document_loaded_twice_stays_once(spark):
    text = "a line that is long enough not to come twice by pure chance, as it seems"
    df = spark.createDataFrame([(7, text), (7, text)], "doc_id long, text string")
    assert sorted(r["kept"] for r in line_runs.remove_repeated_runs(spark, df).collect()) == ["", text]
    assert line_runs.remove_repeated_runs(spark, df.limit(0)).count() == 0
