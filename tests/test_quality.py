"""Data-quality reports add up and agree with each other."""

from __future__ import annotations

import os

from lookback.plans import queries


def test_flight_reasons_partition_the_input(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    counts = {r.reason: r.rows for r in queries.validate_raw_flights(spark, data_dir).collect()}
    raw = queries.read_flights_typed(spark, data_dir).count()
    assert sum(counts.values()) == raw
    quarantined = {r.reason: r["count"] for r in queries.quarantine_bad_flights(spark, data_dir).groupBy("reason").count().collect()}
    assert quarantined == {k: v for k, v in counts.items() if k != "kept" and v > 0}
    assert counts["kept"] == queries.build_flight_table(spark, data_dir).where("dep_ts IS NOT NULL").count()


def test_weather_profile_covers_every_row(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    n = queries.read_weather_raw(spark, data_dir).count()
    per_column = {}
    for r in queries.validate_raw_weather(spark, data_dir).collect():
        per_column[r.column_name] = per_column.get(r.column_name, 0) + r.rows
    assert len(per_column) == 6 and set(per_column.values()) == {n}


def test_dropped_reasons_add_up(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    counts = {r.reason: r.rows for r in queries.flights_dropped_by_join(spark, data_dir).collect()}
    assert sum(counts.values()) == queries.build_flight_table(spark, data_dir).count()
    assert counts["joined"] == queries.build_flight_weather(spark, data_dir).count()
