"""The mix of sources against targets computed one by one."""

from __future__ import annotations

import pytest

from lookback.llm import mixture


def plain_targets(sizes, weights, limit):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > limit * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = limit * sizes[s]
            left -= target[s]
        open_ -= full


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 500, None: 300, "Z": 1, "é": 40, "c": 0}, {"only": 7}, {"a": 1, "b": 1, "c": 1, "d": 10_000}],
)
def test_targets(spark, sizes):
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r["source"]: r["target"] for r in mixture.source_targets(spark, df).collect()}
    assert got == pytest.approx(plain_targets(sizes, mixture.WEIGHTS, mixture.MAX_REPEATS))


def test_mix_comes_near_the_targets_and_repeats_itself(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 10 = 0 THEN 'a' WHEN id % 10 < 4 THEN NULL ELSE 'b' END AS source",
        "repeat('w ', CAST(id % 7 AS int)) AS text", "id AS copies", "'x' AS row",
    )
    rows = mixture.repetitions(spark, docs).collect()
    again = mixture.repetitions(spark, docs.repartition(5)).collect()
    assert len(rows) == 6000 and sorted(map(tuple, rows)) == sorted(map(tuple, again))
    taken, target = {}, {}
    for r in rows:
        assert r["copies"] <= 3
        taken[r["target"]] = taken.get(r["target"], 0) + r["copies"] * r["size"]
    assert all(abs(n - t) <= 0.1 * t for t, n in taken.items()) and len(taken) == 3
    mix = mixture.mixed(spark, docs)
    assert mix.columns == docs.columns and mix.count() == sum(r["copies"] for r in rows)


def test_missing_values_and_empty_tables(spark):
    schema = "doc_id long, source string, text string"
    rows = mixture.repetitions(spark, spark.createDataFrame([(1, None, None), (None, "a", "")], schema)).collect()
    assert [(r["size"], r["target"], r["copies"]) for r in rows] == [(0, 0.0, 0)] * 2
    assert mixture.repetitions(spark, spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError):
        mixture.source_targets(spark, spark.createDataFrame([], "source string, size long"), max_repeats=0.5)
