"""Seeded draws, class balancing, the split, chunk assignment and the metrics."""

from __future__ import annotations

import math
from lookback.operators import sampling as sp


def labelled(spark, negatives=800, positives=200):
    rows = [(i, 0) for i in range(negatives)] + [(negatives + i, 1) for i in range(positives)]
    return spark.createDataFrame(rows, "id long, label int")


def within_sd(observed, n, p, k=5.0):
    return abs(observed - n * p) <= k * math.sqrt(n * p * (1 - p))


def test_class_counts_ratio(spark):
    got = {r.label: (r.rows, r.ratio) for r in sp.class_counts(labelled(spark)).collect()}
    assert got == {0: (800, 0.25), 1: (200, 0.25)}


def test_balance_keeps_minority_and_samples_majority(spark):
    df = labelled(spark)
    kept = sp.balance_classes(df)
    counts = {r.label: r["count"] for r in kept.groupBy("label").count().collect()}
    assert counts[1] == 200
    assert within_sd(counts[0], 800, 0.25)
    assert kept.exceptAll(df).count() == 0


def test_balance_samples_the_actual_majority(spark):
    kept = sp.balance_classes(labelled(spark, negatives=100, positives=900))
    counts = {r.label: r["count"] for r in kept.groupBy("label").count().collect()}
    assert counts[0] == 100 and within_sd(counts[1], 900, 100 / 900)


def test_balance_edge_cases(spark):
    assert sp.balance_classes(labelled(spark, 0, 0).limit(0)).count() == 0
    assert sp.balance_classes(labelled(spark, 50, 50)).count() == 100


def test_split_is_complete_disjoint_and_reproducible(spark):
    df = labelled(spark, 5000, 5000)
    a = sp.train_test_split(df, 0.3, 42)
    b = sp.train_test_split(df.repartition(7), 0.3, 42)
    assert a.count() == 10000
    tests = a.where("split = 'test'").count()
    assert within_sd(tests, 10000, 0.3)
    assert a.exceptAll(b).count() == 0
    other_seed = sp.train_test_split(df, 0.3, 7)
    assert a.exceptAll(other_seed).count() > 0


def test_equal_rows_with_a_key_draw_apart(spark):
    df = spark.range(10_000).selectExpr("id AS key", "1 AS feature", "CAST(id % 5 = 0 AS int) AS label")
    assert within_sd(sp.train_test_split(df, 0.3, key="key").where("split = 'test'").count(), 10_000, 0.3)
    assert within_sd(sp.balance_classes(df, key="key").where("label = 0").count(), 8000, 0.25)


def test_equal_rows_draw_apart_without_a_key(spark):
    df = spark.range(10_000).selectExpr("1 AS feature", "CAST(id % 5 = 0 AS int) AS label")
    assert within_sd(sp.train_test_split(df).where("split = 'test'").count(), 10_000, 0.3)
    assert within_sd(sp.balance_classes(df).where("label = 0").count(), 8000, 0.25)
    assert within_sd(sp.bernoulli_sample(df, 0.1).count(), 10_000, 0.1)


def predictions(spark, tp, fp, fn, tn):
    rows = [(1, 1.0)] * tp + [(0, 1.0)] * fp + [(1, 0.0)] * fn + [(0, 0.0)] * tn
    return spark.createDataFrame(rows, "label int, prediction double")
