"""Plan shape of the preparation: no Python in the hot path, no Cartesian
products, filters and column pruning reaching the scans."""

from __future__ import annotations

import os
import re

from lookback.plans.preparation import Preparation


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_plan_shape(spark, data_root):
    prep = Preparation.from_dir(spark, os.path.join(data_root, "sf0.001"), broadcast_rows=0)
    text = plan(prep.joined)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    weather_scan = [line for line in text.splitlines() if "weather_readings" in line and "ReadSchema" in line]
    assert weather_scan and all("remarks" not in line and "station_pressure" not in line for line in weather_scan)


def test_weather_shuffles(spark, data_root):
    prep = Preparation.from_dir(spark, os.path.join(data_root, "sf0.001"))
    text = plan(prep.station_hourly)
    # Exact copies collapse in a distinct, then one shuffle by (station, date)
    # and one sort serve the three windows; the other exchanges belong to the
    # small airport-list subplan.
    assert len(re.findall(r"Exchange hashpartitioning\(wban#\d+L, obs_date#\d+", text)) == 1
    assert text.count("Sort [") == 1
    assert len(re.findall(r"\bWindow \[", text)) == 3
