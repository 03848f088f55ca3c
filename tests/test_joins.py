"""Salted joins give the same rows as a plain join, with or without hot keys."""

from __future__ import annotations

import os
import re

from lookback.operators.joins import hot_keys, salted_join
from lookback.plans.preparation import Preparation

from rows import mismatch, spark_rows


def test_split_join_matches_plain_join(spark):
    # Made-up keys: key 1 holds most rows, key 9 has no right-hand row.
    left = spark.createDataFrame([(1, i) for i in range(500)] + [(k, k) for k in range(2, 10)] + [(None, 0)], "k int, v int")
    right = spark.createDataFrame([(k, f"r{k}") for k in range(1, 9)], "k int, r string")
    assert [(r.k, r._salts) for r in hot_keys(left, ["k"], 100).collect()] == [(1, 5)]
    for how in ("inner", "left"):
        plain = spark_rows(left.join(right, ["k"], how))[1]
        for hot_rows in (100, 1, None):
            hot = hot_rows and hot_keys(left, ["k"], hot_rows)
            got = spark_rows(salted_join(left, right, ["k"], hot, how))[1]
            assert mismatch(got, plain) is None, (how, hot_rows)


def test_hot_airport_days_join_like_the_rest(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    normal = Preparation.from_dir(spark, data_dir, hot_rows=None).joined
    forced = Preparation.from_dir(spark, data_dir, hot_rows=50).joined
    a, b = spark_rows(normal)[1], spark_rows(forced)[1]
    assert len(a) > 0 and mismatch(a, b) is None
