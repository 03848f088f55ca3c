"""Approximate and sampled reports stay within their stated error bounds,
checked against exact computations on the sample data."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lookback.plans import queries
from lookback.plans.preparation import Preparation


@pytest.fixture(scope="module")
def prep(spark, data_root):
    return Preparation.from_dir(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quantiles_are_observed_values_near_their_rank(spark, prep, data_dir):
    delays = defaultdict(list)
    for r in prep.flights.select("origin_id", "delay_min").collect():
        delays[r.origin_id].append(r.delay_min)
    for r in queries.approx_delay_quantiles_by_origin(spark, data_dir).collect():
        values = sorted(delays[r.origin_id])
        n = len(values)
        assert r.flights == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_routes_within_five_percent(spark, prep, data_dir):
    exact = {
        r.dep_date: r.n
        for r in prep.flights.where("dep_ts IS NOT NULL")
        .groupBy(F.to_date("dep_ts").alias("dep_date"))
        .agg(F.countDistinct("origin_id", "dest_id").alias("n"))
        .collect()
    }
    got = {r.dep_date: r.routes for r in queries.approx_distinct_routes_by_day(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_sampled_late_share_within_five_standard_errors(spark, prep, data_dir):
    exact = {
        r.origin_id: (r.n, r.late)
        for r in prep.joined.groupBy("origin_id")
        .agg(F.count("*").alias("n"), F.count_if(F.col("delay_min") >= 15).alias("late"))
        .collect()
    }
    total = sum(n for n, _ in exact.values())
    rows = queries.approx_late_share_sampled(spark, data_dir).collect()
    assert abs(sum(r.sampled for r in rows) - 0.1 * total) <= 5 * math.sqrt(total * 0.1 * 0.9)
    for r in rows:
        n, late = exact[r.origin_id]
        p = late / n
        se = math.sqrt(max(p * (1 - p), 1e-9) / r.sampled)
        assert abs(r.late_share - p) <= 5 * se + 1e-9
