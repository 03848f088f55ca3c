"""Repairs of conversations against a search over all edit strings. The turns are
made up for the test."""

from __future__ import annotations

import re
from itertools import product

import pytest

from lookback.llm import conversations as cv

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """Cost and letters of the best repair, by trying everything in order of cost."""
    seen, rows = set(), []
    for role, text in turns:
        must_go = not text.strip(cv.WHITE_SPACE) or (role, text) in seen
        seen.add((role, text))
        late = 0 if text.rstrip(cv.WHITE_SPACE)[-1:] in tuple(cv.SENTENCE_ENDS) else 1
        rows.append((role[:1], must_go, late))
    found = []

    def search(at, roles, cost, audit, inserted):
        if at == len(rows) and SOUND.fullmatch(roles):
            found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                search(at, roles + role, cost + 2, audit + "I", inserted + 1)
        if at < len(rows):
            initial, must_go, late = rows[at]
            search(at + 1, roles, cost + 3, audit + "D", 0)
            if not must_go:
                search(at + 1, roles + initial, cost + late, audit + "K", 0)
                for role in "ua":
                    search(at + 1, roles + role, cost + 2 + late, audit + "R", 0)

    search(0, "", 0, "", 0)
    return min(found)


def test_every_short_conversation_gets_the_best_repair():
    kinds = [("system", "a."), ("user", "b."), ("assistant", "c"), ("user", " "), ("tool", "d.")]
    cases = [c for n in range(4) for c in product(kinds, repeat=n)]
    for case in cases:
        faults, seen = [], set()
        for role, text in case:
            faults.append((role[:1], cv.UNUSABLE if (role, text) in seen else cv.fault_of(text)))
            seen.add((role, text))
        cost, end = cv.best_end([cv.turn_table(*f) for f in faults])
        audit = cv.edits_between(faults, cv.START, end) + cv.ENDINGS[end]
        assert (cost, audit) == plain_repair(case), case


@pytest.mark.parametrize("part_turns", [2, 1000])
def test_repairs_do_not_depend_on_the_size_of_parts(spark, monkeypatch, part_turns):
    monkeypatch.setattr(cv, "PART_TURNS", part_turns)
    turns = {
        1: [("user", "a."), ("user", "b"), ("assistant", "c."), ("assistant", "c."), ("user", "")],
        2: [("system", "x."), ("assistant", "y?"), ("user", "a."), ("system", "x.")],
        None: [("user", "z."), ("assistant", "z.")],
        3: [("user", "\t ")],
    }
    rows = [(c, i + 2 * (i > 2), r, t, "extra") for c, ts in turns.items() for i, (r, t) in enumerate(ts)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, parts string")
    found, parts = cv.repair(spark, df)
    counts = {r["conv_id"]: r for r in found.collect()}
    edits: dict = {}
    for r in sorted(parts.collect(), key=lambda r: r["part"]):
        audit, roles = edits.get(r["conv_id"], ("", ""))
        edits[r["conv_id"]] = (audit + r["audit"], roles + "".join(role[0] for role in r["roles"]))
        assert len(r["texts"]) == len(r["roles"])
    for conv, ts in turns.items():
        assert (counts[conv]["cost"], edits[conv][0]) == plain_repair(ts)
        assert SOUND.fullmatch(edits[conv][1])
    first = counts[1]
    assert [first[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 1, 1, 1, 2]


def test_missing_values_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    found, parts = cv.repair(spark, spark.createDataFrame([(1, None, None, None), (1, None, "user", "a.")], schema))
    row = found.collect()[0]
    assert (row["gaps"], row["blank"], row["cost"]) == (0, 1, 5)
    assert "".join(r["audit"] for r in parts.orderBy("part").collect()) == "DKI"
    found, parts = cv.repair(spark, spark.createDataFrame([], schema))
    assert found.count() == 0 and parts.count() == 0
