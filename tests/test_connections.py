"""Journeys against a plain search, and delay quantiles against sorted delays."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from lookback.operators import delay_summaries as ds
from lookback.plans.preparation import Preparation
from lookback.plans.storage import checkpointed, run_folder


def plain_search(flights, start, date):
    """Earliest arrivals by going through the day's flights one by one until
    nothing changes, for each number of flights."""
    noon = dt.datetime.combine(date, dt.time(12))
    best = {start: (noon - dt.timedelta(minutes=45), 0)}
    for flown in range(1, 100):
        before = dict(best)
        for origin, dest, dep, arr in flights:
            if dep < arr <= noon + dt.timedelta(hours=24) and dep >= noon and origin in before:
                if dep >= before[origin][0] + dt.timedelta(minutes=45) and (dest not in best or arr < best[dest][0]):
                    best[dest] = (arr, flown)
        if best == before:
            return {(date, a): v for a, v in best.items() if a != start}


def test_rolling_quantiles_stay_within_their_rank_error(spark, data_root):
    flights = Preparation.from_dir(spark, os.path.join(data_root, "sf0.01")).flights.where("dep_ts IS NOT NULL AND arr_ts IS NOT NULL")
    # Delays made up with few ties, so that summaries have to merge them.
    flights = checkpointed(spark, flights.withColumn("delay_min", F.col("delay_min") + F.abs(F.hash("dep_ts", "dest_id", "arr_ts") % 1000) / 10), "delays")
    path = run_folder(spark, "summaries")
    ds.store_summaries(flights, path, points=50)
    ds.store_summaries(flights.where("dep_ts < '2024-02-05'"), path, points=50)  # a rerun replaces its days
    delays: dict = {}
    for r in flights.select("origin_id", F.to_date("dep_ts").alias("d"), "delay_min").collect():
        delays.setdefault((r[0], r[1]), []).append(r[2])
    rows = ds.rolling_quantiles(ds.read_summaries(spark, path)).collect()
    assert {(r["origin_id"], r["date"]) for r in rows} == set(delays)
    for r in rows:
        days = [r["date"] - dt.timedelta(days=i) for i in range(7)]
        known = sorted(x for d in days for x in delays.get((r["origin_id"], d), []))
        assert r["flights"] == len(known)
        for name, q in ds.QUANTILES.items():
            first = known.index(r[name]) + 1
            last = first + known.count(r[name]) - 1
            rank = math.ceil(q * len(known))
            assert max(first - rank, rank - last, 0) <= max(1, len(known) / 50), (r, name)
